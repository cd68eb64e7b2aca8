"""Parse lead files from four CRM partners. Leads ineligible for follow-up are quarantined and counted by reason."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
    substring,
    try_element_at,
    try_to_timestamp,
    upper,
    when,
)

from forecourt.functions import lists
from forecourt.functions.base import is_true, alias_columns, make_struct
from forecourt.functions.text import (
    empty,
    first_non_empty,
    null_to_empty,
    empty_to_null,
    matches_keyword,
    strip,
)
from forecourt.functions.times import (
    from_epoch_millis,
    parse_iso_instant,
    format_iso_timestamp,
)
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import lookup_join
from forecourt.operators.mapping import with_computed
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.plans.crm.catalog import (
    IGNORED_LEADS,
    LEAD_KEY,
    LEAD_ZONE,
    ONLINE_ORIGINS,
)
from forecourt.sources.documents import (
    LINEAGE_COLUMNS,
    RECORD_METADATA_COLUMNS,
    parse_json_documents,
    explode_records,
    parse_xml_documents,
)
from forecourt.sources.landing import ALL_TIME, LandingRange, to_aware_datetime
from forecourt.sources.links import link_setting, with_link
from forecourt.sources.tables import read_feed, read_links
from forecourt.storage.run import Run
from forecourt.storage.scratch import materialize

# Polls overlap, so leads older than this were already ingested by an earlier poll.
POLL_WINDOW = "INTERVAL 10 MINUTES"
MAX_COMMENT_LENGTH = 5000

POLLED_LEAD_SCHEMA = """struct<
    leadID:string, dateCreated:string, source:struct<source:string>, provider:string, manufacturer:string,
    customer:struct<
        userID:string, familyName:string, emails:array<struct<address:string>>,
        phoneNumbers:array<struct<type:string, number:string>>, addresses:array<struct<type:string, city:string>>,
        allowed:struct<email:boolean>>,
    status:struct<status:string>, firstNote:struct<note:string>,
    agent:struct<userID:string, givenName:string, familyName:string>,
    vehiclesOfInterest:array<struct<vin:string, year:string, make:string, model:string, isNew:boolean>>>"""
_PUSHED_LEAD_SCHEMA = """
    Prospect struct<
        ProspectId:string, ProspectType:string, IsCiLead:string, ProspectStatusType:string, InsertedBy:string,
        ProspectNote:array<string>, PrimarySalesPerson:string>,
    DesiredVehicle struct<Vin:string>"""
_VERSIONED_LEADS_SCHEMA = """array<struct<
    id:string, createdTime:double, source:struct<sourceType:string>,
    assignees:array<struct<arcId:string, id:string, isPrimary:boolean>>,
    customers:array<struct<
        lastName:string, emails:array<struct<emailId:string, emailType:string>>,
        phones:array<struct<type:string, number:string>>>>,
    contacts:array<struct<
        name:struct<lastName:string>, emailCommunications:array<struct<email:string, preferred:boolean>>,
        phoneCommunications:array<struct<phoneType:string, completeNumber:string, preferred:boolean>>>>>>"""
_BUNDLED_LEADS_SCHEMA = """struct<
    leads:array<struct<id:string, createdAt:string, buyerRef:string, vehicleRefs:array<string>, notesLink:string>>,
    contacts:array<struct<
        contactId:string, lastName:string, email:string, unsubscribedAll:string, unsubscribedEmail:string>>,
    vehicles:array<struct<vehicleId:string, vin:string>>,
    links:array<struct<href:string, notes:array<string>>>>"""


def is_missing_contact_info() -> Column:
    """Return whether a row has neither an email nor a phone number."""
    return empty("email") & empty("phone")


def format_polled_leads(files: DataFrame) -> DataFrame:
    """Parse and validate leads from polled JSON arrays."""
    return validate_polled_leads(
        explode_records(
            parse_json_documents(files, f"array<{POLLED_LEAD_SCHEMA}>"), "document"
        )
    ).drop("record")


def validate_polled_leads(leads: DataFrame, since: Column | None = None) -> DataFrame:
    """Extract and validate the lead fields in each `record`.

    Leads created before `since` (the poll's start time) are rejected as too old. If `since` is omitted
    or null, the cutoff is `POLL_WINDOW` before the landing time.
    """
    window_start = expr(f"landed_at - {POLL_WINDOW}")
    customer = col("record.customer")
    phone = lists.find_or_first(
        customer["phoneNumbers"],
        lambda p: matches_keyword(p["type"], "mobile", "cell", "main")
        & (p["number"] != ""),
    )
    columns = {
        "crm_lead_id": empty_to_null("record.leadID"),
        "crm_consumer_id": empty_to_null(customer["userID"]),
        "lead_ts": try_to_timestamp(
            concat("record.dateCreated", lit("Z")), lit("MMMM, d yyyy HH:mm:ssX")
        ),
        "origin": upper("record.source.source"),
        "lead_source": first_non_empty("record.provider", "record.manufacturer"),
        "last_name": empty_to_null(customer["familyName"]),
        "email": empty_to_null(lists.first(customer["emails"])["address"]),
        "phone": empty_to_null(phone["number"]),
        "city": empty_to_null(
            lists.find_or_first(
                customer["addresses"], lambda a: matches_keyword(a["type"], "main")
            )["city"]
        ),
        "email_optin": coalesce(customer["allowed"]["email"], lit(True)),
        "vins": lists.filter_non_empty("record.vehiclesOfInterest.vin"),
    }
    return validate_rows(
        leads.withColumns(columns),
        no_time=col("lead_ts").isNull(),
        too_old=col("lead_ts")
        < (window_start if since is None else coalesce(since, window_start)),
        wrong_origin=~is_true(col("record.source.source").isin(*ONLINE_ORIGINS)),
        no_contact=is_missing_contact_info(),
    )


def format_pushed_leads(files: DataFrame, links: DataFrame) -> DataFrame:
    """Parse and validate one lead per XML file, mapping its status with the status map on its dealer's link."""
    prospect = col("document.Prospect")
    status = empty_to_null(prospect["ProspectStatusType"])
    extracted_time = empty_to_null(
        regexp_extract(prospect["InsertedBy"], r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", 0)
    )
    note = lists.find_or_first(
        prospect["ProspectNote"], lambda text: ~text.contains("Best Time")
    )
    columns = {
        "crm_lead_id": empty_to_null(prospect["ProspectId"]),
        "vin": empty_to_null("document.DesiredVehicle.Vin"),
        "original_status": status,
        "lead_status": try_element_at("statuses", status),
        "lead_time": coalesce(extracted_time, format_iso_timestamp("landed_at")),
        "time_guessed": extracted_time.isNull(),
        "lead_comment": substring(null_to_empty(note), 1, MAX_COMMENT_LENGTH),
        **_parse_salesperson_name(empty_to_null(prospect["PrimarySalesPerson"])),
    }
    documents = parse_xml_documents(files, _PUSHED_LEAD_SCHEMA)
    return validate_rows(
        with_link(
            documents,
            links,
            "crm",
            statuses=link_setting("status_map", "map<string,string>"),
        ),
        unknown_dealer=col("link_id").isNull(),
        not_a_lead=prospect["IsCiLead"] == "false",
        wrong_origin=~prospect["ProspectType"].eqNullSafe("Internet"),
    ).select(*LINEAGE_COLUMNS, "reason", *alias_columns(columns))


def format_versioned_leads(
    files: DataFrame, links: DataFrame, since: datetime | str | None = None
) -> DataFrame:
    """Parse and validate leads from JSON arrays, using the API version configured on each dealer's link."""
    documents = with_link(
        parse_json_documents(files, _VERSIONED_LEADS_SCHEMA),
        links,
        "crm",
        configured=link_setting("api_version"),
    )
    version = when(col("configured") == "v3", "v3").otherwise("v4")
    leads = explode_records(documents, "document", api_version=version)
    people = when(col("api_version") == "v3", _extract_people_v3()).otherwise(
        _extract_people_v4()
    )
    columns = {
        "crm_lead_id": empty_to_null("record.id"),
        "lead_ts": coalesce(from_epoch_millis("record.createdTime"), "landed_at"),
        "origin": upper("record.source.sourceType"),
        **{
            name: empty_to_null(f"people.{name}")
            for name in ("last_name", "email", "phone", "salesperson_id")
        },
    }
    return validate_rows(
        with_computed(leads, people=people).select(
            *RECORD_METADATA_COLUMNS, "api_version", *alias_columns(columns)
        ),
        too_old=col("lead_ts") < (since and to_aware_datetime(since)),
        wrong_origin=~is_true(col("origin").isin("INTERNET", "OEM")),
        no_contact=is_missing_contact_info(),
    )


def format_bundled_leads(files: DataFrame) -> DataFrame:
    """Parse bundled leads and join their contacts, vehicles and notes, each first reduced to one row per join key."""
    bundles = materialize(parse_json_documents(files, _BUNDLED_LEADS_SCHEMA))

    def explode_items(array_field: str, id_field: str, join_key: str) -> DataFrame:
        items = bundles.select(
            "file_id", posexplode(f"document.{array_field}").alias("place", "item")
        )
        return items.withColumn(join_key, empty_to_null(f"item.{id_field}"))

    def build_lookup(
        array_field: str, id_field: str, join_key: str, **columns: Column
    ) -> DataFrame:
        deduplicated = first_per_key(
            explode_items(array_field, id_field, join_key),
            ["file_id", join_key],
            ["place"],
        )
        return deduplicated.select("file_id", join_key, *alias_columns(columns))

    contacts = build_lookup(
        "contacts",
        "contactId",
        "buyer",
        last_name=empty_to_null("item.lastName"),
        email=empty_to_null("item.email"),
        email_optin=empty("item.unsubscribedAll") & empty("item.unsubscribedEmail"),
    )
    vehicles = build_lookup(
        "vehicles", "vehicleId", "vehicle", vin=empty_to_null("item.vin")
    )
    notes = (
        explode_items("links", "href", "link")
        .where(size("item.notes") > 0)
        .groupBy("file_id", "link")
        .agg(flatten(lists.collect_in_order("item.notes", "place")).alias("notes"))
    )
    columns = {
        "crm_lead_id": empty_to_null("record.id"),
        "lead_ts": parse_iso_instant("record.createdAt"),
        "buyer": "record.buyerRef",
        "vehicle": lists.first("record.vehicleRefs"),
        "link": "record.notesLink",
    }
    leads = validate_rows(
        explode_records(bundles, "document.leads").select(
            *RECORD_METADATA_COLUMNS, *alias_columns(columns)
        ),
        no_time=col("lead_ts").isNull(),
        outside_poll=expr(
            f"lead_ts NOT BETWEEN landed_at - {POLL_WINDOW} AND landed_at"
        ),
    )
    for join_key, lookup in (
        ("buyer", contacts),
        ("vehicle", vehicles),
        ("link", notes),
    ):
        leads = lookup_join(leads, lookup, ["file_id", join_key]).drop(join_key)
    return leads


def lead_json_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest polled JSON leads into the unified zone if they are recent, originated online and have contact info.

    Reads the `lead_json` feed. Prefers a mobile or main phone number and the main address. Email opt-in
    defaults to true unless explicitly declined. Returns the new leads.
    """
    files = read_feed(spark, source, "lead_json", landed, folder)
    return LEAD_ZONE.ingest("lead_json", files, format_polled_leads, target).select(
        "file_id",
        "position",
        "crm_lead_id",
        "crm_consumer_id",
        "lead_ts",
        "origin",
        "lead_source",
        "email",
        "phone",
        "city",
        "email_optin",
        "vins",
    )


def lead_xml_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest pushed XML leads into the unified zone, mapping dealer-specific statuses to canonical ones.

    Reads the `lead_xml` feed. The partner embeds the lead timestamp in free text; if it is missing, the
    landing time is used and `time_guessed` is set. Offline leads are added to the ignore list, and unmapped
    statuses are reported. Returns the new leads.
    """
    files = read_feed(spark, source, "lead_xml", landed, folder)
    links = read_links(spark, source)
    leads = LEAD_ZONE.ingest(
        "lead_xml",
        files,
        lambda new_files: format_pushed_leads(new_files, links),
        target,
        _report_exceptions,
    )
    return leads.select(
        "file_id",
        "crm_lead_id",
        "vin",
        "original_status",
        "lead_status",
        "lead_time",
        "time_guessed",
        "lead_comment",
        "salesperson_first",
        "salesperson_last",
    )


def lead_versioned_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
    since: datetime | str | None = None,
) -> DataFrame:
    """Ingest leads into the unified zone using each dealer's version of the partner's schema.

    Reads the `lead_api` feed. Uses v4 unless the dealer's link specifies 'v3'. Keeps only internet or OEM leads
    with contact info, excluding those created before `since` if it is given. Returns the new leads.
    """
    files = read_feed(spark, source, "lead_api", landed, folder)
    links = read_links(spark, source)
    return LEAD_ZONE.ingest(
        "lead_api",
        files,
        lambda new_files: format_versioned_leads(new_files, links, since),
        target,
    ).select(
        "file_id",
        "position",
        "api_version",
        "crm_lead_id",
        "lead_ts",
        "origin",
        "last_name",
        "email",
        "phone",
        "salesperson_id",
    )


def lead_reference_join(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Enrich polled leads with their referenced contact, vehicle and notes, and ingest them into the unified zone.

    Reads the `lead_bundle` feed, resolving references within each file. Unmatched references produce nulls, and
    the joins never drop or duplicate a lead. Returns the new leads within each poll's ten-minute window.
    """
    files = read_feed(spark, source, "lead_bundle", landed, folder)
    return LEAD_ZONE.ingest("lead_bundle", files, format_bundled_leads, target).select(
        "file_id",
        "position",
        "crm_lead_id",
        "lead_ts",
        "last_name",
        "email",
        "email_optin",
        "vin",
        "notes",
    )


def _report_exceptions(run: Run, leads: DataFrame) -> None:
    offline = leads.where("reason = 'wrong_origin' AND crm_lead_id IS NOT NULL")
    run.insert_missing(IGNORED_LEADS, offline.select(*LEAD_KEY).distinct())
    unmapped = filter_accepted(leads).where(
        "lead_status IS NULL AND original_status IS NOT NULL"
    )
    run.report(
        "unmapped_statuses", unmapped.groupBy("dealer_code", "original_status").count()
    )


def _parse_salesperson_name(name: Column) -> dict[str, Column]:
    """Split a 'Last, First' name. Any other format is used as the first name, with commas removed."""
    parts = split(name, ",")
    has_two_parts = size(parts) == 2
    return {
        "salesperson_first": strip(
            when(has_two_parts, get(parts, 1)).otherwise(array_join(parts, ""))
        ),
        "salesperson_last": when(has_two_parts, strip(get(parts, 0))).when(
            name.isNotNull(), ""
        ),
    }


def _primary_assignee() -> Column:
    return lists.find_or_first(
        "record.assignees", lambda assignee: assignee["isPrimary"]
    )


def _extract_people_v3() -> Column:
    customer = lists.first("record.customers")
    return make_struct(
        last_name=customer["lastName"],
        email=lists.find_or_first(
            customer["emails"], lambda email: email["emailType"] == "PRIMARY"
        )["emailId"],
        phone=lists.find_or_first(
            customer["phones"], lambda phone: phone["type"] == "CELL"
        )["number"],
        salesperson_id=_primary_assignee()["arcId"],
    )


def _extract_people_v4() -> Column:
    contact = lists.first("record.contacts")
    phone = lists.find_or_first(
        contact["phoneCommunications"],
        lambda p: p["preferred"] & (p["phoneType"] == "MOBILE"),
    )
    return make_struct(
        last_name=contact["name"]["lastName"],
        email=lists.find_or_first(
            contact["emailCommunications"], lambda email: email["preferred"]
        )["email"],
        phone=phone["completeNumber"],
        salesperson_id=_primary_assignee()["id"],
    )
