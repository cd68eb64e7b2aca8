"""Search and lookup queries for leads and their consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from forecourt.functions import lists
from forecourt.functions.base import is_true, alias_columns
from forecourt.functions.json_text import parse_json
from forecourt.functions.text import is_non_empty, empty_to_null
from forecourt.functions.times import format_iso_timestamp
from forecourt.operators.filters import Filters, apply_filters
from forecourt.operators.joins import lookup_join
from forecourt.operators.mapping import with_computed
from forecourt.operators.ordered import descending_key
from forecourt.operators.paging import paginate
from forecourt.operators.rules import filter_accepted, first_matching_rule
from forecourt.plans.crm.activities import ACTIVITIES, validate_activities
from forecourt.plans.crm.catalog import (
    LEAD_KEY,
    LEADS,
    filter_applicable_changes,
    deduplicate_lead_messages,
    read_changes,
)
from forecourt.plans.crm.consumers import (
    CONSUMERS,
    PATCHABLE_COLUMNS,
    consumer_key,
    crm_consumer_patch,
    crm_consumer_upsert,
    read_stored_consumers,
)
from forecourt.plans.crm.lead_updates import LEAD_VINS, lead_update_apply
from forecourt.plans.crm.leads import LEAD_SALESPERSONS, LEAD_VEHICLES, lead_load
from forecourt.plans.crm.salespersons import ASSIGNMENTS, lead_salesperson_sync
from forecourt.sources.landing import ALL_TIME, MESSAGE_ORDER, LandingRange
from forecourt.sources.links import get_active_links, with_link, time_zone_or_utc
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse


def filter_visible_to_caller(
    df: DataFrame, links: DataFrame, caller: str | None
) -> DataFrame:
    """Filter to dealers whose CRM partner is `caller`; None denotes an internal service, which sees all partners."""
    linked = with_link(
        df, links, "crm", "inner", partner="partner", zone=time_zone_or_utc()
    )
    return linked if caller is None else linked.where(col("partner") == caller)


def resolve_leads(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """Resolve each lead id to its lead, consumers and activities in a single aggregation over both tables."""
    salespersons = F.filter(
        lists.null_to_empty_array("salespersons"),
        lambda person: is_non_empty(person["salesperson_id"]),
    )
    primary_last = concat(
        F.filter(salespersons, lambda p: ~is_true(p["is_primary"])),
        F.filter(salespersons, lambda p: p["is_primary"]),
    )
    leads = messages.select(
        *LEAD_KEY,
        empty_to_null("crm_consumer_id").alias("consumer"),
        struct(
            *MESSAGE_ORDER, "lead_status", primary_last["salesperson_id"].alias("team")
        ).alias("lead"),
    )
    activity_ref = parse_json("payload", "struct<activity_ref:string>")["activity_ref"]
    activities = with_computed(
        changes, ref=when(col("kind") == "activity", activity_ref)
    ).select(
        *LEAD_KEY,
        when(is_non_empty("ref"), struct(*MESSAGE_ORDER, "ref")).alias("activity"),
    )
    aggregated = (
        leads.unionByName(activities, allowMissingColumns=True)
        .where(is_non_empty("crm_lead_id"))
        .groupBy(*LEAD_KEY)
        .agg(
            F.min("lead").alias("lead"),
            (F.min("consumer") != F.max("consumer")).alias("several_consumers"),
            sort_array(collect_set("activity"), asc=False).alias("activities"),
        )
    )
    outcome = first_matching_rule(
        not_found=col("lead").isNull(), ambiguous=col("several_consumers")
    )
    detail_paths = {
        "message_id": "lead.message_id",
        "lead_status": "lead.lead_status",
        "salesperson_ids": "lead.team",
        "activity_refs": "activities.ref",
    }
    detail_columns = {
        name: when(col("outcome") == "found", col(path))
        for name, path in detail_paths.items()
    }
    return aggregated.withColumn("outcome", outcome.otherwise("found")).select(
        *LEAD_KEY, "outcome", *alias_columns(detail_columns)
    )


def with_current_details(leads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Enrich stored leads with `vins`, `salesperson_ids` and their consumer's contact details."""
    initial_vins = (
        warehouse.read(LEAD_VEHICLES)
        .where(is_non_empty("vin"))
        .select("lead_id", "pos", "vin")
    )
    vin_history = initial_vins.unionByName(
        warehouse.read(LEAD_VINS).where("is_change"), allowMissingColumns=True
    )
    vins = vin_history.groupBy("lead_id").agg(
        lists.collect_in_order("vin", *MESSAGE_ORDER, "pos").alias("vins")
    )
    for name, table in (("team", ASSIGNMENTS), ("first_team", LEAD_SALESPERSONS)):
        salesperson_ids = lists.collect_sorted_set(
            empty_to_null("salesperson_id")
        ).alias(name)
        leads = leads.join(
            warehouse.read(table).groupBy("lead_id").agg(salesperson_ids),
            "lead_id",
            "left",
        )
    columns = {
        "vins": lists.null_to_empty_array("vins"),
        "salesperson_ids": coalesce("team", lists.null_to_empty_array("first_team")),
    }
    leads = leads.join(vins, "lead_id", "left").withColumns(columns)

    keyed_leads = leads.withColumns(
        consumer_key() | {"stated_id": col("crm_consumer_id")}
    )
    enriched = lookup_join(
        keyed_leads,
        read_stored_consumers(warehouse).select(*CONSUMERS.key, *PATCHABLE_COLUMNS),
        CONSUMERS.key,
        null_safe=True,
    )
    return enriched.withColumn("crm_consumer_id", col("stated_id"))


def lead_search(
    spark: SparkSession,
    source: str,
    caller: str | None = None,
    landed: LandingRange = ALL_TIME,
    newest_first: bool = True,
    page_size: int = 20,
) -> DataFrame:
    """Return paginated leads for a partner's dealers in a time window, including VINs added by later updates.

    Leads that first landed within `landed` are paginated per dealer. VINs are listed newest
    first. If `caller` is None, all dealers are included.
    """
    links = read_links(spark, source)
    messages = filter_visible_to_caller(
        read_table(spark, source, "lead_records", LandingRange(end=landed.end)),
        links,
        caller,
    )
    initial_vins = lists.filter_non_empty("vehicles.vin").alias("own_vins")
    leads = landed.select(deduplicate_lead_messages(messages)).select(
        *LEAD_KEY, *MESSAGE_ORDER, "crm_consumer_id", initial_vins
    )
    leads = materialize(leads)

    changes = filter_visible_to_caller(
        read_table(spark, source, "lead_changes", LandingRange(start=landed.start)),
        links,
        caller,
    )
    changes = filter_applicable_changes(
        read_changes(changes, ["lead"], "struct<vehicles:array<struct<vin:string>>>"),
        leads,
    )
    vins_newest_first = lists.collect_in_order(
        lists.filter_non_empty("change.vehicles.vin"), *MESSAGE_ORDER, ascending=False
    )
    added_vins = (
        changes.where(size("change.vehicles") > 0)
        .groupBy(*LEAD_KEY)
        .agg(flatten(vins_newest_first).alias("added_vins"))
    )

    sort_keys = [unix_micros("landed_at"), col("message_id")]
    pages = paginate(
        leads,
        ["dealer_code"],
        [descending_key(key) if newest_first else key for key in sort_keys],
        page_size,
    )
    return lookup_join(pages, added_vins, LEAD_KEY).select(
        *LEAD_KEY,
        "message_id",
        "page",
        "total_records",
        "total_pages",
        concat(lists.null_to_empty_array("added_vins"), "own_vins").alias("vins"),
    )


def lead_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every CRM lead id to its lead, salespersons and activities, unless it is unknown or ambiguous.

    An id is 'not_found' if it appears only in changes, and 'ambiguous' if it maps to multiple consumers.
    Primary salespersons are listed last, and activities newest first.
    """
    return resolve_leads(
        read_table(spark, source, "lead_records"),
        read_table(spark, source, "lead_changes"),
    )


def lead_status_lookup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    message_ids: Sequence[int] | None = None,
    caller: str | None = None,
) -> DataFrame:
    """Return the leads stored by `lead_load` with their current status, salespersons and consumer details.

    Leads are identified by message id. If `message_ids` is given, only those are returned, and an id that is not
    found gets a row with a null `link_id`. `caller` restricts results to that partner's dealers. Without a
    target, the leads, their changes and the consumer patches are loaded from `source` first.
    """
    root = Warehouse(spark, target).root
    if not target:
        for job in (
            lead_load,
            lead_update_apply,
            lead_salesperson_sync,
            crm_consumer_upsert,
            crm_consumer_patch,
        ):
            job(spark, source, root)
    warehouse = Warehouse.existing(spark, root)
    partner_links = read_links(spark, source).select("link_id", "partner")
    leads = lookup_join(
        warehouse.read(LEADS).where("source = 'lead_records'"),
        partner_links,
        ["link_id"],
        "inner",
    )
    if caller is not None:
        leads = leads.where(col("partner") == caller)
    if message_ids is not None:
        leads = leads.where(col("message_id").isin(list(message_ids)))
    state_columns = [
        "crm_consumer_id",
        "lead_status",
        "lead_comment",
        "vins",
        "salesperson_ids",
        *PATCHABLE_COLUMNS,
    ]
    enriched = with_current_details(leads, warehouse).select(
        "message_id", "link_id", "partner", "lead_ts", *state_columns
    )
    if message_ids is None:
        return enriched
    requested_ids = explode(lit(sorted(set(message_ids))).cast("array<bigint>")).alias(
        "message_id"
    )
    return spark.range(1).select(requested_ids).join(enriched, "message_id", "left")


def lead_activity_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    caller: str | None = None,
    filters: Filters | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Return each lead's valid activities, paginated newest first, with due times in the dealer's time zone.

    Reads the table maintained by `lead_activity_load`. `caller` restricts results to that partner's
    dealers. Filters on unknown columns are rejected.
    """
    links = read_links(spark, source)
    if target:
        activities = Warehouse.existing(spark, target).read(ACTIVITIES)
    else:
        leads = deduplicate_lead_messages(read_table(spark, source, "lead_records"))
        activities = filter_accepted(
            validate_activities(read_table(spark, source, "lead_changes"), leads, links)
        )
    projected = activities.select(
        *LEAD_KEY, *MESSAGE_ORDER, "activity_type", "notes", "due_at"
    )
    matches = materialize(
        apply_filters(
            filter_visible_to_caller(projected, links, caller), filters, strict=True
        )
    )
    newest_first = [
        descending_key(unix_micros("landed_at")),
        descending_key("message_id"),
    ]
    return paginate(matches, LEAD_KEY, newest_first, page_size).select(
        *LEAD_KEY,
        "message_id",
        "page",
        "position",
        "total_records",
        "activity_type",
        "notes",
        format_iso_timestamp("due_at", "zone").alias("due_local"),
    )


def crm_consumer_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    caller: str | None = None,
    filters: Filters | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Return the stored CRM consumers of active dealers, ordered by CRM id and paginated per dealer link.

    `caller` restricts results to that partner's dealers. `filters` can reference any column,
    such as `dealer_code` and `crm_consumer_id`. Without a target, `source` is loaded first.
    """
    root = Warehouse(spark, target).root
    if not target:
        crm_consumer_upsert(spark, source, root)
    partner_links = get_active_links(read_links(spark, source), "crm").select(
        "link_id", "dealer_code", "partner"
    )
    if caller is not None:
        partner_links = partner_links.where(col("partner") == caller)
    consumers = read_stored_consumers(Warehouse.existing(spark, root)).where(
        is_non_empty("crm_consumer_id")
    )
    matches = apply_filters(
        lookup_join(consumers, partner_links, ["link_id"], "inner"),
        filters,
        strict=True,
    )
    return paginate(matches, ["link_id"], ["crm_consumer_id"], page_size).select(
        "link_id",
        "crm_consumer_id",
        "page",
        "total_records",
        "dealer_code",
        "partner",
        "first_name",
        "last_name",
        "email",
        "phone",
        "city",
        "postal_code",
        "email_optin",
        "sms_optin",
    )
