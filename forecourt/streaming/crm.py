"""Streaming jobs for CRM leads and activities."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from forecourt.functions.text import empty, is_non_empty
from forecourt.functions.times import format_iso_timestamp, to_micros
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.operators.throttle import throttle
from forecourt.plans.crm.activities import read_activities
from forecourt.sources.links import brand, with_link, time_zone_or_utc
from forecourt.sources.tables import read_links
from forecourt.storage.layouts import FolderOutput, Table
from forecourt.storage.run import Run
from forecourt.streaming.runner import IngestConfig, StreamJob

EMITTED_LEADS = Table(
    "passed_leads",
    "message_id bigint, dealer_code string, crm_consumer_id string, crm_lead_id string, landed_at timestamp",
)
# The stream's only state: consumers whose throttle interval has not expired.
RECENT_EMISSIONS = Table(
    "recent_lead_passes", "crm_consumer_id string, landed_at timestamp"
)
ACTIVITY_EVENTS = Table(
    "activity_events",
    """message_id bigint, link_id bigint, partner string, override_partner string, crm_lead_id string,
    activity_type string, due_local string""",
)
ACTIVITY_OUTBOX = FolderOutput("activity_outbox", ["partner"], "json")


def throttle_leads(run: Run, batch_df: DataFrame, interval: timedelta) -> None:
    """Emit at most one lead per consumer per `interval`, and evict expired throttle state."""
    messages = run.unseen(batch_df, "message_id")
    run.quarantine(
        messages.where(empty("crm_consumer_id"))
        .distinct()
        .withColumn("reason", lit("no_consumer_id"))
    )
    candidates = EMITTED_LEADS.conform(messages.where(is_non_empty("crm_consumer_id")))
    recent_emissions = run.read(RECENT_EMISSIONS)
    leads_to_emit = throttle(
        candidates,
        ["crm_consumer_id"],
        "landed_at",
        "message_id",
        interval,
        recent_emissions,
        run.stage,
    )
    emitted = run.append(EMITTED_LEADS, leads_to_emit)

    max_landed_micros = batch_df.agg(F.max(unix_micros("landed_at"))).first()[0]
    if max_landed_micros is not None:
        emissions = recent_emissions.union(RECENT_EMISSIONS.conform(emitted.result()))
        run.replace(
            RECENT_EMISSIONS,
            emissions.where(
                unix_micros("landed_at") > max_landed_micros - to_micros(interval)
            ),
        )


def build_activity_events(changes: DataFrame, links: DataFrame) -> DataFrame:
    """Enrich activities with routing fields from their dealer link, setting `reason` on invalid rows."""
    enriched = with_link(
        read_activities(changes),
        links,
        "crm",
        partner="partner",
        override_partner=brand(),
        zone=time_zone_or_utc(),
    )
    return validate_rows(enriched, no_dealer=col("link_id").isNull()).withColumn(
        "due_local", format_iso_timestamp("due_at", "zone")
    )


def lead_stream_dedupe(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    ingest_config: IngestConfig = IngestConfig(),
    seconds: int = 300,
) -> DataFrame:
    """Deduplicate leads per consumer within `seconds`, so that a resubmitted form isn't answered twice.

    Suppressed leads don't extend the interval, and leads without a consumer ID are quarantined. The
    only state is `recent_lead_passes`, from which consumers are evicted when their interval expires.
    Maintains and returns `passed_leads`.
    """
    interval = timedelta(seconds=seconds)
    job = StreamJob(
        "lead_stream_dedupe",
        "lead_records",
        lambda run, batch_df: throttle_leads(run, batch_df, interval),
    )
    return job.run(spark, source, target, ingest_config).read(EMITTED_LEADS)


def activity_event_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    ingest_config: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Route lead activities to their dealer's CRM partner, with any brand override and the local due time.

    Malformed activities and those from unknown dealers are quarantined. Writes `activity_outbox`
    partitioned by partner. Maintains and returns `activity_events`.
    """
    links = read_links(spark, source)

    def process_batch(run: Run, changes: DataFrame) -> None:
        events = run.stage(
            build_activity_events(
                run.unseen(changes.where("kind = 'activity'"), "message_id"), links
            )
        )
        run.append(ACTIVITY_EVENTS, filter_accepted(events))
        run.publish(ACTIVITY_OUTBOX, ACTIVITY_EVENTS.conform(filter_accepted(events)))
        run.quarantine(events.select(*changes.columns, "reason"))

    job = StreamJob(
        "activity_event_stream", "lead_changes", process_batch, in_order=False
    )
    return job.run(spark, source, target, ingest_config).read(ACTIVITY_EVENTS)
