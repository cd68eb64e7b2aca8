"""Process the CRM partner's XML feed of all events for all of a dealer's prospects.

Only leads eligible for follow-up are relevant. Leads created offline or before the dealer was
onboarded are kept on an ignore list, to distinguish their events from those of missing leads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    max_by,
    replace,
    struct,
    try_element_at,
    when,
)

from forecourt.functions.base import is_true, alias_columns, make_struct
from forecourt.functions.text import empty, empty_to_null
from forecourt.operators.dedupe import first_per_key, last_per_key
from forecourt.operators.joins import flag_matches, semi_join, anti_join, lookup_join
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.plans.crm.catalog import (
    IGNORED_LEADS,
    LEAD_EVENT_ZONE,
    LEAD_KEY,
    LEAD_STATE_COLUMNS,
    LEADS,
    merge_leads,
    get_lead_batch,
    union_polled_leads,
)
from forecourt.plans.crm.lead_updates import LEAD_METADATA, ignore_offline_leads
from forecourt.plans.crm.salespersons import (
    ASSIGNMENTS,
    change_mentions,
    final_teams,
    starting_mentions,
    store_teams,
    with_team_ids,
)
from forecourt.plans.crm.webhook_formats import salesperson_names
from forecourt.sources.documents import (
    LINEAGE_COLUMNS,
    RECORD_METADATA_COLUMNS,
    explode_records,
    parse_xml_documents,
)
from forecourt.sources.landing import ALL_TIME, MESSAGE_ORDER, LandingRange
from forecourt.sources.links import get_active_links, link_setting, with_link
from forecourt.sources.tables import read_feed, read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.warehouse import Warehouse

# IDs of the events that reassign a lead to another salesperson.
REASSIGNMENT_EVENTS = ("29", "30")

PENDING_EVENTS = Table(
    "waiting_lead_events",
    """file_id bigint, landed_at timestamp, dealer_code string, path string, crm_lead_id string,
    crm_consumer_id string, event_id string, original_status string, salesperson string""",
)

_EVENT_SCHEMA = """Record struct<
    Identifier:struct<ProspectId:string, NameRecId:string>,
    Disposition:struct<DispositionEventId:string, DispositionEventName:string, DispositionPrimarySalesperson:string>>"""


def read_events(files: DataFrame) -> DataFrame:
    """Parse one event per file. `salesperson` is only set for reassignments."""
    ids = col("document.Record.Identifier")
    event = col("document.Record.Disposition")
    is_reassignment = event["DispositionEventId"].isin(*REASSIGNMENT_EVENTS)
    columns = {
        "crm_lead_id": ids["ProspectId"],
        "crm_consumer_id": ids["NameRecId"],
        "event_id": event["DispositionEventId"],
        "original_status": event["DispositionEventName"],
        "salesperson": when(is_reassignment, event["DispositionPrimarySalesperson"]),
    }
    normalized_columns = [
        empty_to_null(value).alias(name) for name, value in columns.items()
    ]
    return parse_xml_documents(files, _EVENT_SCHEMA).select(
        *LINEAGE_COLUMNS, "reason", *normalized_columns
    )


def validate_events(
    events: DataFrame, links: DataFrame, ignored_leads: DataFrame
) -> DataFrame:
    """Map each event to a status using its dealer's status map, and set a rejection `reason` on invalid events."""
    linked = with_link(
        events, links, "crm", statuses=link_setting("status_map", "map<string,string>")
    )
    columns = {
        "lead_status": try_element_at("statuses", "original_status"),
        # The partner provides no salesperson IDs, so derive one from the name.
        "salesperson_id": replace("salesperson", lit(" "), lit("")),
    }
    return validate_rows(
        flag_matches(
            linked.withColumns(columns), ignored_leads, LEAD_KEY, "is_ignored"
        ),
        unknown_dealer=col("link_id").isNull(),
        no_lead_id=empty("crm_lead_id"),
        ignored_lead=col("is_ignored"),
        no_salesperson=col("event_id").isin(*REASSIGNMENT_EVENTS)
        & empty("salesperson"),
    ).drop("link_id", "statuses", "is_ignored")


def apply_reassignments(teams: DataFrame, reassignments: DataFrame) -> DataFrame:
    """Apply reassignments to each lead's sales team without replaying them sequentially.

    A reassignment replaces every primary salesperson with a different name, or populates an empty team.
    A primary is therefore retained only if all reassignments name them; otherwise the latest assignee replaces them.
    """
    salesperson = struct("salesperson_id", col("salesperson").alias("name"))
    only_name = when(F.min("salesperson") == F.max("salesperson"), F.min("salesperson"))
    summaries = reassignments.groupBy("lead_id", *LEAD_KEY).agg(
        max_by(salesperson, struct(*MESSAGE_ORDER)).alias("last"),
        only_name.alias("only_name"),
    )
    is_primary = coalesce("is_primary", lit(True))
    is_replaced = (
        is_primary & col("last").isNotNull() & ~is_true(col("name") == col("only_name"))
    )
    columns = {
        name: when(is_replaced, col("last")[name]).otherwise(col(name))
        for name in ("salesperson_id", "name")
    }
    members = teams.join(summaries, ["lead_id", *LEAD_KEY], "full").withColumns(
        columns | {"is_primary": is_primary}
    )
    return first_per_key(ASSIGNMENTS.conform(members), ASSIGNMENTS.key, ["name"])


def apply_events(run: Run, new_leads: DataFrame, events: DataFrame) -> None:
    """Store new leads with their teams and apply `events`, which must include `lead_id` and `first_consumer_id`."""
    stored_ids = run.read(LEADS).select(
        "lead_id", col("crm_consumer_id").alias("stored_consumer_id")
    )
    backfill_candidates = lookup_join(
        events.where("crm_consumer_id IS NOT NULL"), stored_ids, ["lead_id"]
    )
    backfill_candidates = backfill_candidates.where(
        empty("first_consumer_id") & empty("stored_consumer_id")
    )
    consumer_updates = first_per_key(backfill_candidates, ["lead_id"], MESSAGE_ORDER)
    consumer_updates = consumer_updates.select(
        "lead_id",
        *MESSAGE_ORDER,
        make_struct(value="crm_consumer_id").alias("crm_consumer_id")
    )
    columns = {"lead_status": make_struct(value="lead_status"), "events": lit(1)}
    status_updates = events.select("lead_id", *MESSAGE_ORDER, *alias_columns(columns))
    merge_leads(
        run,
        new_leads,
        status_updates.unionByName(consumer_updates, allowMissingColumns=True),
        ["events"],
    )
    latest_events = last_per_key(events, LEAD_KEY, MESSAGE_ORDER)
    run.upsert(
        LEAD_METADATA,
        latest_events.selectExpr(
            *LEAD_KEY, "'last_event' AS name", "original_status AS value"
        ),
    )

    reassignments = events.where("salesperson IS NOT NULL")
    initial_mentions = starting_mentions(new_leads)
    salesperson = make_struct(
        salesperson_id="salesperson_id", name="salesperson", is_primary=lit(True)
    )
    mentions = initial_mentions.union(
        change_mentions(reassignments, lit(False), array(salesperson))
    )
    existing_teams = semi_join(run.read(ASSIGNMENTS), mentions, ["lead_id"])
    teams = existing_teams.union(
        final_teams(anti_join(initial_mentions, existing_teams, ["lead_id"]))
    )
    store_teams(
        run, mentions, existing_teams, apply_reassignments(teams, reassignments)
    )


def ignore_historical_leads(files: DataFrame, target: str | None = None) -> DataFrame:
    """Add prospects from unprocessed history files to the ignore list in `target`, and return the list."""
    warehouse = Warehouse(files.sparkSession, target)
    with warehouse.run("historical_lead_load") as run:
        documents = parse_xml_documents(
            run.unseen(files, "file_id"), "Prospect array<struct<ProspectId:string>>"
        )
        prospects = explode_records(
            documents, "document.Prospect.ProspectId"
        ).withColumnRenamed("record", "crm_lead_id")
        prospects = run.stage(validate_rows(prospects, no_lead_id=empty("crm_lead_id")))
        run.quarantine(prospects.select(*RECORD_METADATA_COLUMNS))
        run.insert_missing(
            IGNORED_LEADS, filter_accepted(prospects).select(*LEAD_KEY).distinct()
        )
    return warehouse.read(IGNORED_LEADS)


def lead_event_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Convert a CRM's XML events into status changes and reassignments for leads eligible for follow-up.

    Reads the `lead_event` feed and writes `unified_lead_events`. Event names are mapped using the
    dealer's status map. Events for ignored leads and reassignments without a salesperson are quarantined.
    """
    links = read_links(spark, source)
    ignored_leads = Warehouse(spark, target).read(IGNORED_LEADS)

    def format_events(files: DataFrame) -> DataFrame:
        events = validate_events(read_events(files), links, ignored_leads)
        return events.withColumns(salesperson_names(col("salesperson"))).drop(
            "salesperson"
        )

    files = read_feed(spark, source, "lead_event", landed, folder)
    return LEAD_EVENT_ZONE.ingest("lead_event", files, format_events, target)


def lead_event_apply(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Apply a CRM's XML events to the stored leads, skipping historical and offline leads.

    An event overwrites the status (with null if unmapped) and backfills a missing consumer ID; a reassignment
    also replaces the primary salespersons. The latest event name is stored as `last_event` in `lead_metadata`.
    Events for unknown leads are held in `waiting_lead_events` and retried on the next run; other rejected events
    are quarantined. Returns each lead of an active dealer with its team and the number of events `applied`.
    """
    warehouse = Warehouse(spark, target)
    links = read_links(spark, source)
    historical_lead_load(spark, source, warehouse.root, landed)
    with warehouse.run("lead_event_apply") as run:
        messages = read_table(spark, source, "lead_records", landed)
        leads = get_lead_batch(run, messages, *LEAD_STATE_COLUMNS[1:], "salespersons")
        events = read_events(
            run.unseen(read_feed(spark, source, "lead_event", landed), "file_id")
        )
        events = events.unionByName(run.read(PENDING_EVENTS), allowMissingColumns=True)
        events = validate_events(events, links, ignore_offline_leads(run, messages))

        column_renames = {"crm_consumer_id": "first_consumer_id", "landed_at": "since"}
        events = lookup_join(
            events,
            union_polled_leads(run, leads.known).withColumnsRenamed(column_renames),
            LEAD_KEY,
        )
        events = run.stage(
            validate_rows(
                events, unknown_lead=isnull("lead_id"), early=expr("landed_at < since")
            )
        )
        run.replace(PENDING_EVENTS, events.where("reason = 'unknown_lead'"))
        run.quarantine(
            events.where("reason <> 'unknown_lead'").select(
                *PENDING_EVENTS.schema.names, "reason"
            )
        )
        apply_events(
            run,
            leads.new,
            filter_accepted(events).withColumnRenamed("file_id", "message_id"),
        )
    stored_leads = semi_join(
        warehouse.read(LEADS).where("events IS NOT NULL"),
        get_active_links(links, "crm"),
        ["dealer_code"],
    )
    return with_team_ids(
        flag_matches(stored_leads, warehouse.read(IGNORED_LEADS), LEAD_KEY, "ignored"),
        warehouse,
    ).selectExpr(
        *LEAD_KEY,
        "ignored",
        "lead_status",
        "crm_consumer_id",
        "primary_ids",
        "other_ids",
        "events AS applied"
    )


def historical_lead_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Add prospects that predate a dealer's onboarding to its ignore list.

    Reads the `lead_history` feed, whose XML files have one `Prospect` element per prospect. Returns
    the insert-only `ignored_leads` table.
    """
    return ignore_historical_leads(
        read_feed(spark, source, "lead_history", landed, folder), target
    )
