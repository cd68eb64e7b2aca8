"""Lead ingestion: validation, idempotent inserts and duplicate enquiry detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    concat,
    lit,
    min_by,
    posexplode,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)

from forecourt.functions import lists
from forecourt.functions.base import ColumnOrName, is_true, alias_columns, make_struct
from forecourt.functions.text import is_non_empty, empty_to_null
from forecourt.functions.times import parse_iso_instant, to_micros
from forecourt.operators.admission import find_rejections
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import lookup_join
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.plans.crm.catalog import (
    LEADS,
    ONLINE_ORIGINS,
    with_lead_id_and_source,
    merge_leads,
)
from forecourt.plans.crm.lead_formats import is_missing_contact_info
from forecourt.sources.landing import ALL_TIME, MESSAGE_ORDER, LandingRange
from forecourt.sources.links import with_link, time_zone_or_utc
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.warehouse import Warehouse

# The vehicles and salespersons originally submitted with each lead.
LEAD_VEHICLES = Table(
    "lead_vehicles",
    """lead_id string, pos int, vin string, stock_no string, make string, model string, model_year string,
    vehicle_condition string""",
)
LEAD_SALESPERSONS = Table(
    "lead_salespersons",
    "lead_id string, pos int, salesperson_id string, name string, is_primary boolean",
)
LEAD_OUTCOMES = Table(
    "lead_outcomes",
    "message_id bigint, link_id bigint, outcome string, conflict_with bigint, lead_ts timestamp",
)

_DEDUP_KEY = ["link_id", "crm_consumer_id", "crm_lead_id"]
_MIN_TIME_SENTINEL = -(1 << 63)


def validate_leads(
    messages: DataFrame, links: DataFrame, existing_leads: DataFrame
) -> DataFrame:
    """Return one row per message with its rejection `reason`, or its `lead_ts` if it is valid."""
    validated = validate_rows(
        with_link(messages, links, "crm", zone=time_zone_or_utc()),
        wrong_origin=~is_true(col("origin").isin(*ONLINE_ORIGINS)),
        no_contact=is_missing_contact_info(),
        no_dealer=col("link_id").isNull(),
    )
    columns = [*_DEDUP_KEY, *MESSAGE_ORDER]
    existing_leads = existing_leads.where("link_id IS NOT NULL").withColumn(
        "crm_consumer_id", col("first_consumer_id")
    )
    candidates = existing_leads.select(*columns, lit(0).alias("age")).union(
        filter_accepted(validated).select(*columns, lit(1))
    )
    first_messages = (
        candidates.where(is_non_empty("crm_consumer_id") & is_non_empty("crm_lead_id"))
        .groupBy(*_DEDUP_KEY)
        .agg(min_by("message_id", struct("age", *MESSAGE_ORDER)).alias("holder"))
    )
    key_matches = lookup_join(
        filter_accepted(validated).select(*_DEDUP_KEY, "message_id"),
        first_messages,
        _DEDUP_KEY,
        "inner",
    )
    conflicts = (
        key_matches.where("holder <> message_id")
        .select("message_id", "holder")
        .distinct()
    )
    # Detect conflicts on a narrow projection so that full messages are shuffled only once, by message id.
    deduplicated = first_per_key(validated, ["message_id"], ["landed_at"]).join(
        conflicts, "message_id", "left"
    )
    lead_ts = when(col("lead_time").isNull(), col("landed_at")).otherwise(
        parse_iso_instant("lead_time", "zone")
    )
    return validate_rows(deduplicated, conflict=col("holder").isNotNull()).select(
        *messages.columns,
        "link_id",
        "reason",
        col("holder").alias("conflict_with"),
        when(col("reason").isNull(), lead_ts).alias("lead_ts"),
    )


def insert_leads(run: Run, leads: DataFrame) -> None:
    """Store accepted leads with their `vehicles` and `salespersons`."""
    for table, column in (
        (LEAD_VEHICLES, "vehicles"),
        (LEAD_SALESPERSONS, "salespersons"),
    ):
        run.append(
            table,
            table.completed(
                leads.select("lead_id", posexplode(column)).select("*", "col.*")
            ),
        )
    merge_leads(run, leads)


def flag_duplicates(messages: DataFrame, lookback: timedelta) -> DataFrame:
    """Flag leads that match a previously accepted lead.

    An accepted lead is indexed by lead id, by consumer id, and by consumer id with each of its VINs. Later leads
    are looked up by lead id and by each of their consumer ids, combined with the first vehicle's VIN if present.
    """
    candidates = messages.where(
        (col("origin") == "Internet")
        & is_non_empty("crm_consumer_id")
        & ~is_missing_contact_info()
    )
    landed_micros = unix_micros("landed_at")
    first_vin = empty_to_null(lists.first("vehicles")["vin"])
    lead_keys = array_compact(
        array(
            when(is_non_empty("crm_lead_id"), _build_match_key("lead", "crm_lead_id"))
        )
    )
    vins_with_null = array_prepend(
        array_distinct(lists.filter_non_empty("vehicles.vin")), lit(None).cast("string")
    )
    consumer_ids = array_distinct(
        array_prepend(lists.filter_non_empty("merged_ids"), col("crm_consumer_id"))
    )
    request_columns = {
        "scope": "dealer_code",
        "id": "message_id",
        "at": landed_micros,
        "claims": concat(
            lead_keys,
            transform(
                vins_with_null,
                lambda vin: _build_match_key("person", "crm_consumer_id", vin),
            ),
        ),
        "probes": concat(
            transform(
                lead_keys,
                lambda key: make_struct(token=key, since=lit(_MIN_TIME_SENTINEL)),
            ),
            transform(
                consumer_ids,
                lambda consumer_id: make_struct(
                    token=_build_match_key("person", consumer_id, first_vin),
                    since=landed_micros - to_micros(lookback),
                ),
            ),
        ),
    }
    requests = candidates.select(*alias_columns(request_columns)).distinct()
    outcome = when(col("token").isNull(), "accepted").when(
        col("token").startswith("lead"), "known"
    )
    return (
        candidates.select(col("message_id").alias("id"))
        .distinct()
        .join(find_rejections(requests), "id", "left")
        .select(
            *alias_columns(
                {
                    "message_id": "id",
                    "outcome": outcome.otherwise("duplicate"),
                    "matched_message_id": "blocked_by",
                }
            )
        )
    )


def lead_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Insert each valid new lead once, with its time parsed to a timestamp, and return every message's outcome.

    A valid lead has an online origin, contact details and an active dealer. If its consumer and lead ids are
    already in use, it is a 'conflict' with the message that first used them. Maintains `leads`, `lead_vehicles`,
    `lead_salespersons` and `lead_outcomes`.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("lead_load") as run:
        messages = run.unseen(
            read_table(spark, source, "lead_records", landed), "message_id"
        )
        validated = run.stage(
            validate_leads(messages, read_links(spark, source), run.read(LEADS))
        )
        insert_leads(run, with_lead_id_and_source(filter_accepted(validated)))
        run.append(
            LEAD_OUTCOMES,
            validated.withColumn("outcome", coalesce("reason", lit("inserted"))),
        )
        run.quarantine(validated)
    return warehouse.read(LEAD_OUTCOMES)


def lead_duplicate_screen(
    spark: SparkSession, source: str, days: int = 30
) -> DataFrame:
    """Flag leads that duplicate an accepted lead for the same consumer (including merged ids) and vehicle.

    A lead whose id was already accepted is 'known'. It is a 'duplicate' if the consumer enquired within
    `days` about its first vehicle, or about anything if it has no vehicle. Only accepted leads can block
    later ones. Returns each online lead's outcome and the message it duplicates.
    """
    return flag_duplicates(
        read_table(spark, source, "lead_records"), timedelta(days=days)
    )


def _build_match_key(key_type: str, *parts: ColumnOrName) -> Column:
    return concat(lit(key_type), to_json(array(*parts)))
