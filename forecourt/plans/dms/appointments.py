"""Load the shared service-appointment table.

Messages can arrive days late, so the sender's event time determines the current version: a message
replaces the stored version only if the stored timestamp is null or earlier.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    unix_micros,
    when,
)

from forecourt.functions.base import is_true, alias_columns
from forecourt.functions.text import empty, is_non_empty, matches_keyword
from forecourt.operators.joins import flag_matches, semi_join, lookup_join
from forecourt.operators.merge import MergePolicy, merge_versions
from forecourt.operators.ordered import (
    descending_key,
    running_max,
    aggregate_preceding_rows,
)
from forecourt.operators.rules import filter_rejected, validate_rows
from forecourt.plans.dms.catalog import APPOINTMENT_ZONE
from forecourt.plans.dms.op_codes import OP_CODES, only_for, with_op_code_ids
from forecourt.sources.landing import ALL_TIME, MESSAGE_ORDER, LandingRange
from forecourt.sources.links import get_active_links, join_dms_links
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.warehouse import Warehouse

APPOINTMENT_KEY = ("link_id", "appointment_no")
APPOINTMENTS = Table(
    "appointments",
    """link_id bigint, appointment_no string, source string, message_id bigint, slot_date string, slot_time string,
    vin string, converted_ro_no string, rescheduled boolean, updated_at timestamp, created_at timestamp,
    booked_through string, reason_code string, comments string, last_ro_no string, last_ro_date date""",
    key=APPOINTMENT_KEY,
)
APPOINTMENT_OP_CODES = Table(
    "appointment_op_codes",
    "link_id bigint, appointment_no string, op_code_id bigint",
    key=(*APPOINTMENT_KEY, "op_code_id"),
)
_CONTRACT_KEY_SCHEMA = "link_id bigint, appointment_no string, contract_no string"
_CONTRACT_KEY = (*APPOINTMENT_KEY, "contract_no")
CONTRACT_TERMS = ("contract_name", "expiration_miles", "message_id")
SERVICE_CONTRACTS = Table(
    "appointment_contracts",
    f"{_CONTRACT_KEY_SCHEMA}, contract_name string, expiration_miles string, message_id bigint",
    key=_CONTRACT_KEY,
)
CONTRACT_MENTIONS = Table(
    "appointment_contract_mentions", f"{_CONTRACT_KEY_SCHEMA}, mentions bigint"
)
# Schema of a counts table; each run appends one row per appointment it received messages for.
COUNT_SCHEMA = "link_id bigint, appointment_no string, messages bigint, ignored bigint"
# A file from another source is treated as a single message.
VERSION_ORDER = ("landed_at", "source", "message_id")

_VERSION_COLUMNS = (
    "message_id",
    "slot_date",
    "slot_time",
    "vin",
    "converted_ro_no",
    "rescheduled",
    "updated_at",
)


def derive_change_times(trans_type: Column, sent_at: Column) -> dict[str, Column]:
    """Derive `rescheduled`, `updated_at` and `created_at`; all are null if the transaction type is missing."""
    rescheduled = when(
        is_non_empty(trans_type), matches_keyword(trans_type, "UPDATE", "DELETE")
    )
    return {
        "rescheduled": rescheduled,
        "updated_at": when(is_non_empty(trans_type), sent_at),
        "created_at": when(~rescheduled, sent_at),
    }


def format_appointment_messages(messages: DataFrame) -> DataFrame:
    """Map messages to the unified zone schema, using each message's ID as its `file_id`."""
    string_columns = [
        "appointment_no",
        "converted_ro_no",
        "slot_date",
        "slot_time",
        "customer_no",
        "last_name",
        "vin",
    ]
    columns = APPOINTMENT_ZONE.typed(string_columns) | derive_change_times(
        col("trans_type"), col("sent_at")
    )
    metadata = {"file_id": "message_id", "reason": lit(None).cast("string")}
    return messages.select(
        "landed_at",
        "dealer_code",
        "op_codes",
        "contracts",
        *alias_columns(metadata | columns),
    ).distinct()


def get_latest_versions(
    existing: DataFrame | None,
    versions: DataFrame,
    order_by: Sequence[str],
    state_columns: Sequence[str],
) -> DataFrame:
    """Return `state_columns` from each appointment's latest version, and `created_at` from its first.

    Applying versions sequentially would keep the first one with the latest `updated_at`, or the last
    one if none has a timestamp. Both are computed as aggregates, so redelivery is idempotent.
    `existing` holds the stored rows for these appointments, with the `order_by` sort keys from earlier calls.
    """
    sort_key_columns = ("_at_standing", "_at_first")
    versions = versions.withColumns(dict.fromkeys(sort_key_columns, struct(*order_by)))
    if existing is not None:
        versions = versions.select(*existing.columns).unionByName(existing)
    version = struct(*state_columns, "_at_standing")
    has_timestamp = col("updated_at").isNotNull()
    newest_first = struct(descending_key(unix_micros("updated_at")), "_at_standing")
    latest_version = coalesce(
        min_by(version, when(has_timestamp, newest_first)),
        max_by(version, when(~has_timestamp, col("_at_standing"))),
    )
    return (
        versions.groupBy(*APPOINTMENT_KEY)
        .agg(
            latest_version.alias("version"),
            F.min(struct("_at_first", "created_at")).alias("first"),
        )
        .select(*APPOINTMENT_KEY, "version.*", "first.*")
    )


def upsert_latest_versions(
    run: Run, table: Table, versions: DataFrame, order_by: Sequence[str]
) -> None:
    """Upsert versions into an appointment table; the result is independent of run order."""
    state_columns = [
        name
        for name in table.schema.names
        if name not in (*APPOINTMENT_KEY, "created_at")
    ]
    sort_key_type = versions.select(struct(*order_by)).dtypes[0][1]
    table_with_sort_keys = run.with_notes(
        table, dict.fromkeys(["_at_standing", "_at_first"], sort_key_type)
    )
    run.upsert(
        table_with_sort_keys,
        get_latest_versions(
            run.touched(table_with_sort_keys, versions),
            table.completed(versions),
            order_by,
            state_columns,
        ),
    )


def count_versions(
    existing: DataFrame, versions: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Count each appointment's distinct `versions`, and those ignored as no newer than the then-current version."""
    with_earlier_time = aggregate_preceding_rows(
        versions, APPOINTMENT_KEY, order_by, earlier_time=running_max("updated_at")
    )
    stored_times = semi_join(existing, versions, APPOINTMENT_KEY).selectExpr(
        *APPOINTMENT_KEY, "updated_at AS stored_time"
    )
    latest_prior_time = greatest("earlier_time", "stored_time")
    is_ignored = latest_prior_time.isNotNull() & ~is_true(
        latest_prior_time < col("updated_at")
    )
    return (
        lookup_join(with_earlier_time, stored_times, APPOINTMENT_KEY)
        .groupBy(*APPOINTMENT_KEY)
        .agg(count("*").alias("messages"), count_if(is_ignored).alias("ignored"))
    )


def with_counts(appointments: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `messages` and `ignored` by summing the `count_versions` output of all runs."""
    totals = counts.groupBy(*APPOINTMENT_KEY).agg(
        *[F.sum(name).alias(name) for name in ("messages", "ignored")]
    )
    return appointments.join(totals, list(APPOINTMENT_KEY), "left").fillna(
        0, ["messages", "ignored"]
    )


def build_appointment_versions(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Add change timestamps to messages that have an appointment number, returning one row per message and dealer link."""
    timestamped = messages.where(is_non_empty("appointment_no")).withColumns(
        derive_change_times(col("trans_type"), col("sent_at"))
    )
    return join_dms_links(
        timestamped.select(
            "dealer_code",
            "appointment_no",
            "landed_at",
            "created_at",
            *_VERSION_COLUMNS,
        ),
        links,
    )


def apply_appointments(run: Run, messages: DataFrame, links: DataFrame) -> None:
    """Merge messages that weren't loaded before into the appointment table and its operation codes."""

    def load_op_codes() -> None:
        operations = explode_message_items(messages, links, "op_codes").withColumn(
            "only_for", only_for("message_id")
        )
        appointment_op_codes = run.stage(
            operations.select("appointment_no", *OP_CODES.key).distinct()
        )
        run.insert_missing(
            APPOINTMENT_OP_CODES, with_op_code_ids(run, appointment_op_codes)
        )

    run.meanwhile(load_op_codes)
    versions = build_appointment_versions(messages, links).withColumn(
        "source", lit("appointment_messages")
    )
    upsert_latest_versions(run, APPOINTMENTS, versions, VERSION_ORDER)
    flagged = flag_matches(
        messages, get_active_links(links, "dms"), ["dealer_code"], "_linked"
    )
    validated = validate_rows(
        flagged,
        no_appointment_number=empty("appointment_no"),
        unknown_dealer=~col("_linked"),
    )
    run.quarantine(
        filter_rejected(validated).drop("_linked").dropDuplicates(["message_id"])
    )


def explode_message_items(
    messages: DataFrame, links: DataFrame, column: str
) -> DataFrame:
    """Explode an array column such as `op_codes` into one row per item and dealer link, with its index in `pos`."""
    items = messages.where(is_non_empty("appointment_no")).select(
        "dealer_code",
        "appointment_no",
        *MESSAGE_ORDER,
        posexplode(column).alias("pos", "item"),
    )
    item_fields = items.schema["item"].dataType.names
    return join_dms_links(
        items.select("*", "item.*").drop("item").dropna("all", subset=item_fields),
        links,
    )


def get_current_appointments(
    spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    """Read the appointments stored in `target`, or compute them from all of `source` if no target is given."""
    if target:
        return Warehouse.existing(spark, target).read(APPOINTMENTS)
    versions = build_appointment_versions(
        read_table(spark, source, "appointment_messages"), read_links(spark, source)
    )
    return get_latest_versions(None, versions, MESSAGE_ORDER, _VERSION_COLUMNS).select(
        *APPOINTMENT_KEY, *_VERSION_COLUMNS, "created_at"
    )


def appointment_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Upsert newly landed appointments and their operation codes; a late message never undoes a newer one.

    The version that stands replaces all values, even with nulls, except for the creation time. Messages
    without a number or an active link are quarantined. Keeps `appointments`, `op_codes` and
    `appointment_op_codes`, and returns the appointments.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("appointment_load") as run:
        messages = run.unseen(
            read_table(spark, source, "appointment_messages", landed), "message_id"
        )
        apply_appointments(run, messages, read_links(spark, source, target))
    return warehouse.read(APPOINTMENTS).select(
        *APPOINTMENT_KEY, *_VERSION_COLUMNS, "created_at"
    )


def service_contract_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Insert the first occurrence of each appointment's service contracts, and count later occurrences as skipped.

    Contracts are keyed by appointment and contract number; an appointment's unnumbered contracts share one
    key. Maintains and returns the insert-only table `appointment_contracts`.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("service_contract_load") as run:
        messages = run.unseen(
            read_table(spark, source, "appointment_messages", landed), "message_id"
        )
        mentions = explode_message_items(
            messages, read_links(spark, source, target), "contracts"
        ).distinct()
        policy = MergePolicy(first=CONTRACT_TERMS, total=["mentions"])
        contracts = merge_versions(
            mentions.withColumn("mentions", lit(1)),
            _CONTRACT_KEY,
            [*MESSAGE_ORDER, "pos"],
            policy,
        )
        contracts = run.stage(contracts)
        run.insert_missing(SERVICE_CONTRACTS, contracts)
        run.append(CONTRACT_MENTIONS, contracts)
    skipped_counts = (
        warehouse.read(CONTRACT_MENTIONS)
        .groupBy(*_CONTRACT_KEY)
        .agg((F.sum("mentions") - 1).alias("skipped"))
    )
    return lookup_join(
        warehouse.read(SERVICE_CONTRACTS), skipped_counts, _CONTRACT_KEY, null_safe=True
    )
