"""Ingest vehicle marketplace enquiries and match them to leads in the dealer's CRM."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    lower,
    size,
    struct,
    try_element_at,
    when,
)

from forecourt.functions import lists
from forecourt.functions.base import alias_columns, recode, make_struct
from forecourt.functions.numbers import zero_to_null
from forecourt.functions.text import (
    empty,
    is_non_empty,
    first_non_empty,
    empty_to_null,
    matches_keyword,
    split_words,
)
from forecourt.functions.times import parse_iso_instant
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import flag_matches, intersect_groups, lookup_join
from forecourt.operators.rules import (
    filter_accepted,
    first_matching_rule,
    validate_rows,
)
from forecourt.plans.crm.catalog import LEAD_ZONE
from forecourt.plans.crm.lead_formats import is_missing_contact_info
from forecourt.sources.documents import LINEAGE_COLUMNS, parse_json_documents
from forecourt.sources.landing import ALL_TIME, FILE_ORDER, MESSAGE_ORDER, LandingRange
from forecourt.sources.links import link_setting, with_link
from forecourt.sources.tables import read_feed, read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

CONDITIONS = {"New": "New", "Showroom": "New", "Used": "Used"}
# Contact types used to match a person, in priority order, mapped to their columns.
CONTACT_TYPE_COLUMNS = {"email": "email", "mobile": "phone", "home": "home_phone"}

_SEARCH_TERMS_SCHEMA = """
    file_id bigint, landed_at timestamp, dealer_code string, first_name string, last_name string, email string,
    phone string, home_phone string, stock_no string, make string, model string"""
UNMATCHED_ENQUIRIES = Table("unmatched_enquiries", _SEARCH_TERMS_SCHEMA)
UNLOADED_ENQUIRIES = Table("unloaded_enquiries", _SEARCH_TERMS_SCHEMA)
MARKET_LEADS = Table(
    "marketplace_leads",
    """link_id bigint, crm_lead_id string, file_id bigint, message_id bigint, lead_status string, first_name string,
    last_name string, email string, stock_no string, make string, model string""",
    key=("link_id", "crm_lead_id"),
)

_TYPED_VALUES_SCHEMA = "array<struct<Type:string, Value:string>>"
_ENQUIRY_SCHEMA = f"""struct<
    Identifier:string, CreatedUtc:string,
    Item:struct<
        ListingType:string, Make:string, Model:string, Identification:{_TYPED_VALUES_SCHEMA},
        PriceList:array<struct<Amount:double>>>,
    Prospect:struct<Name:string, Email:string, PhoneNumbers:array<struct<Type:string, Number:string>>>>"""


def format_enquiries(files: DataFrame) -> DataFrame:
    """Parse each marketplace enquiry into a validated lead row."""
    item = col("document.Item")
    prospect = col("document.Prospect")
    name_parts = split_words(prospect["Name"])
    columns = {
        "crm_lead_id": empty_to_null("document.Identifier"),
        "lead_ts": parse_iso_instant("document.CreatedUtc"),
        "first_name": when(size(name_parts) == 2, get(name_parts, 0)).otherwise(
            empty_to_null(prospect["Name"])
        ),
        "last_name": when(size(name_parts) == 2, get(name_parts, 1)),
        "email": empty_to_null(prospect["Email"]),
        "phone": first_non_empty(
            *[
                lists.find_by_field(prospect["PhoneNumbers"], "Type", phone_type)[
                    "Number"
                ]
                for phone_type in ("Home", "Mobile")
            ]
        ),
        "stock_no": empty_to_null(
            lists.find_by_field(item["Identification"], "Type", "StockNumber")["Value"]
        ),
        "vehicle_condition": recode(item["ListingType"], CONDITIONS),
        "price": zero_to_null(lists.find_last(item["PriceList"])["Amount"]),
    }
    return validate_rows(
        parse_json_documents(files, _ENQUIRY_SCHEMA).select(
            *LINEAGE_COLUMNS, "reason", *alias_columns(columns)
        ),
        no_contact=is_missing_contact_info(),
    )


def extract_search_terms(files: DataFrame) -> DataFrame:
    """Extract the person and vehicle fields from each parseable enquiry, using the CRM's column names."""
    item = col("document.Item")
    prospect = col("document.Prospect")
    name_parts = split_words(prospect["Name"])

    def get_phone_number(phone_type: str) -> Column:
        return lists.first(
            prospect["PhoneNumbers"],
            lambda p: matches_keyword(p["Type"], phone_type)
            & is_non_empty(p["Number"]),
        )["Number"]

    columns = {
        "first_name": lists.first(name_parts),
        "last_name": array_join(F.slice(name_parts, 2, size(name_parts)), " "),
        "email": prospect["Email"],
        "phone": get_phone_number("mobile"),
        "home_phone": get_phone_number("home"),
        "stock_no": lists.first(
            item["Identification"],
            lambda entry: matches_keyword(entry["Type"], "stocknumber"),
        )["Value"],
        "make": item["Make"],
        "model": item["Model"],
    }
    return filter_accepted(parse_json_documents(files, _ENQUIRY_SCHEMA)).select(
        *FILE_ORDER, "dealer_code", *alias_columns(columns)
    )


def match_people(enquiries: DataFrame, messages: DataFrame) -> DataFrame:
    """Match enquiries to consumers by name and any contact detail, using one equi-join key per contact type."""
    key_matches = lookup_join(
        _explode_person_keys(enquiries, "file_id"),
        _build_person_index(messages),
        ["person"],
        "inner",
    )
    matches = key_matches.groupBy("file_id", "crm_consumer_id").agg(
        F.min("person.way").alias("way")
    )
    candidate_counts = matches.groupBy("file_id").agg(count("way").alias("candidates"))
    matched_on = recode("way", dict(enumerate(CONTACT_TYPE_COLUMNS))).alias(
        "matched_on"
    )
    return lookup_join(matches, candidate_counts, ["file_id"], "inner").select(
        "file_id", "crm_consumer_id", matched_on, "candidates"
    )


def match_vehicles(enquiries: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each enquiry with its `outcome` and the earliest message matching both its person and vehicle.

    Identical lookup keys are deduplicated and each consumer's messages are pre-aggregated to the earliest
    per vehicle, which avoids join fan-out between frequent enquirers and popular models.
    """
    person_index = materialize(_build_person_index(messages))
    message_vehicles = messages.where(is_non_empty("crm_consumer_id")).select(
        "*", inline(F.slice("vehicles", 1, 1))
    )
    message = struct(*MESSAGE_ORDER, "crm_lead_id", "lead_status", "stock_no").alias(
        "message"
    )
    vehicle_index = _explode_vehicle_keys(
        message_vehicles, "crm_consumer_id", message
    ).groupBy("vehicle", "crm_consumer_id")
    vehicle_index = materialize(vehicle_index.agg(F.min("message").alias("message")))

    enquiry_keys = _explode_vehicle_keys(
        _explode_person_keys(enquiries, "*"), "file_id", "person"
    )
    key_matches = intersect_groups(
        enquiry_keys.select("person", "vehicle").distinct(),
        person_index,
        vehicle_index,
        "crm_consumer_id",
    )
    earliest_matches = key_matches.groupBy("person", "vehicle").agg(
        F.min("message").alias("message")
    )
    matches_by_enquiry = lookup_join(
        enquiry_keys, earliest_matches, ["person", "vehicle"], "inner"
    ).groupBy("file_id")
    person_matches = lookup_join(
        _explode_person_keys(enquiries, "file_id"),
        person_index.select("person").distinct(),
        ["person"],
        "inner",
    )

    match_results = lookup_join(
        enquiries,
        matches_by_enquiry.agg(F.min("message").alias("message")),
        ["file_id"],
    )
    outcome = first_matching_rule(
        no_person=~col("has_people"),
        no_vehicle=col("message").isNull(),
        stock=col("message.stock_no") == empty_to_null("stock_no"),
    ).otherwise("model")
    return flag_matches(
        match_results, person_matches, ["file_id"], "has_people"
    ).withColumn("outcome", outcome)


def market_lead_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest marketplace enquiries that have contact details into the unified lead zone.

    Reads the `market_lead` feed. A name is split only if it has two words, and a home phone takes precedence
    over a mobile. Returns the new leads.
    """
    files = read_feed(spark, source, "market_lead", landed, folder)
    return LEAD_ZONE.ingest("market_lead", files, format_enquiries, target).select(
        "file_id",
        "crm_lead_id",
        "lead_ts",
        "first_name",
        "last_name",
        "email",
        "phone",
        "stock_no",
        "vehicle_condition",
        "price",
    )


def market_lead_person_match(
    spark: SparkSession, source: str, landed: LandingRange = ALL_TIME
) -> DataFrame:
    """List the dealer's candidate CRM consumers for each enquiry, with the contact type they matched on.

    The marketplace and the CRM share no ids, so consumers are matched case-insensitively on first and last name
    plus email, mobile or home number. Returns one row per enquiry and candidate.
    """
    enquiries = materialize(
        extract_search_terms(read_feed(spark, source, "market_lead", landed))
    )
    return match_people(enquiries, read_table(spark, source, "lead_records"))


def market_lead_vehicle_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Match new enquiries to CRM leads. Leads can arrive late, so unmatched enquiries are retried on the next run.

    Selects the earliest lead of a matching person that has the enquiry's stock number ('stock') or its
    make and model ('model'); otherwise the outcome is 'no_person' or 'no_vehicle'. Maintains
    `unmatched_enquiries` and returns the outcomes of this run.
    """
    with Warehouse(spark, target).run("market_lead_vehicle_match") as run:
        match_results = _match_open_enquiries(
            spark, source, run, landed, UNMATCHED_ENQUIRIES
        )
    return match_results.select(
        "file_id",
        "outcome",
        "message.message_id",
        "message.crm_lead_id",
        "message.lead_status",
    )


def market_lead_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Load each marketplace enquiry as a lead, using the id and status of its match in the dealer's CRM.

    Person and vehicle fields come from the enquiry; if several match the same lead, the first is kept.
    Unmatched enquiries are retried on the next run. Matches with no dealer link, no lead id or a status
    the dealer has not mapped are quarantined. Returns the `marketplace_leads` table.
    """
    warehouse = Warehouse(spark, target)
    status_map = link_setting("status_map", "map<string,string>")
    with warehouse.run("market_lead_load") as run:
        matched = _match_open_enquiries(
            spark, source, run, landed, UNLOADED_ENQUIRIES
        ).where("message IS NOT NULL")
        leads = with_link(
            matched, read_links(spark, source), "crm", statuses=status_map
        ).select(
            *UNLOADED_ENQUIRIES.schema.names,
            "link_id",
            "message.crm_lead_id",
            "message.message_id",
            try_element_at("statuses", col("message.lead_status")).alias("lead_status"),
        )
        validated = validate_rows(
            leads,
            no_dealer=col("link_id").isNull(),
            no_lead_id=empty("crm_lead_id"),
            unmapped_status=col("lead_status").isNull(),
        )
        run.quarantine(validated)
        run.insert_missing(
            MARKET_LEADS,
            first_per_key(filter_accepted(validated), MARKET_LEADS.key, FILE_ORDER),
        )
    return warehouse.read(MARKET_LEADS)


def _match_open_enquiries(
    spark: SparkSession,
    source: str,
    run: Run,
    landed: LandingRange,
    pending_table: Table,
) -> DataFrame:
    """Match new and pending enquiries, then overwrite `pending_table` with those still unmatched."""
    files = run.unseen(read_feed(spark, source, "market_lead", landed), "file_id")
    enquiries = run.stage(
        extract_search_terms(files).unionByName(run.read(pending_table))
    )
    messages = read_table(spark, source, "lead_records", LandingRange(end=landed.end))
    match_results = materialize(match_vehicles(enquiries, messages))
    run.replace(pending_table, match_results.where("message IS NULL"))
    return match_results


def _build_person_index(messages: DataFrame) -> DataFrame:
    return _explode_person_keys(
        messages.where(is_non_empty("crm_consumer_id")), "crm_consumer_id"
    ).distinct()


def _explode_person_keys(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    key_fields = {
        "dealer": "dealer_code",
        "first": lower("first_name"),
        "last": lower("last_name"),
    }
    keys = [
        make_struct(**key_fields, way=lit(priority), contact=lower(column))
        for priority, column in enumerate(CONTACT_TYPE_COLUMNS.values())
    ]
    with_full_name = df.where(is_non_empty("first_name") & is_non_empty("last_name"))
    return with_full_name.select(
        *passthrough_columns, explode(array(*keys)).alias("person")
    ).where(is_non_empty("person.contact"))


def _explode_vehicle_keys(
    df: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    keys = array(
        when(is_non_empty("stock_no"), array("dealer_code", "stock_no")),
        when(
            is_non_empty("make") & is_non_empty("model"),
            array("dealer_code", "make", "model"),
        ),
    )
    return df.select(*passthrough_columns, explode(keys).alias("vehicle")).where(
        "vehicle IS NOT NULL"
    )
