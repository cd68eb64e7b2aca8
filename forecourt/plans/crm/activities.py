"""Notes, appointments and calls recorded on a lead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, lower

from forecourt.functions.base import is_true
from forecourt.functions.text import empty, is_non_empty, empty_to_null
from forecourt.functions.times import parse_iso_instant
from forecourt.operators.dedupe import last_per_key
from forecourt.operators.joins import semi_join, anti_join, lookup_join
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.plans.crm.catalog import LEAD_KEY, read_changes, get_lead_batch
from forecourt.sources.landing import ALL_TIME, MESSAGE_ORDER, LandingRange
from forecourt.sources.links import with_link
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.warehouse import Warehouse

ACTIVITY_TYPES = ("note", "appointment", "phone_call_task", "outbound_call")
TYPES_WITH_DUE_TIME = ("appointment", "phone_call_task")

ACTIVITIES = Table(
    "lead_activities",
    """message_id bigint, landed_at timestamp, link_id bigint, dealer_code string, crm_lead_id string,
    activity_ref string, activity_type string, notes string, due_at timestamp, crm_activity_id string""",
    key=["message_id"],
)
# Receipts are persisted because they can arrive before their activity.
RECEIPTS = Table(
    "activity_receipts",
    "dealer_code string, activity_ref string, crm_activity_id string",
    key=("dealer_code", "activity_ref"),
)


def read_activities(changes: DataFrame) -> DataFrame:
    """Parse distinct activity messages into typed columns; malformed messages get a rejection `reason`."""
    payload_schema = (
        "struct<activity_ref:string, activity_type:string, notes:string, due_at:string>"
    )
    parsed_columns = {
        "activity_ref": col("change.activity_ref"),
        "activity_type": lower(empty_to_null("change.activity_type")),
        "notes": col("change.notes"),
        "due_at": parse_iso_instant("change.due_at"),
    }
    activities = read_changes(changes, ["activity"], payload_schema).withColumns(
        parsed_columns
    )
    return validate_rows(activities, unreadable=col("change").isNull()).drop("change")


def validate_activities(
    changes: DataFrame, leads: DataFrame, links: DataFrame
) -> DataFrame:
    """Join distinct activities to their dealer link and set a rejection `reason` on invalid rows."""
    lead_arrivals = leads.select(*LEAD_KEY, col("landed_at").alias("_since"))
    activity_type = col("activity_type")
    return validate_rows(
        with_link(
            lookup_join(read_activities(changes), lead_arrivals, LEAD_KEY), links, "crm"
        ),
        unknown_type=~is_true(activity_type.isin(*ACTIVITY_TYPES)),
        missing_notes=(activity_type == "note") & empty("notes"),
        missing_due=activity_type.isin(*TYPES_WITH_DUE_TIME) & col("due_at").isNull(),
        unknown_lead=~is_true(expr("_since <= landed_at")),
        no_dealer=col("link_id").isNull(),
    ).drop("_since")


def get_latest_receipts(changes: DataFrame) -> DataFrame:
    """Return the latest id reported by the CRM for each activity."""
    receipts = read_changes(
        changes, ["receipt"], "struct<activity_ref:string, crm_activity_id:string>"
    )
    receipts_with_ref = receipts.select("*", "change.*").where(
        is_non_empty("activity_ref")
    )
    return RECEIPTS.conform(
        last_per_key(receipts_with_ref, RECEIPTS.key, MESSAGE_ORDER)
    )


def lead_activity_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Store valid new activities, attach the ids reported by the CRM, and return each activity's outcome.

    A valid activity has a known type, a lead that has already landed, and an active dealer. Notes also
    require text, and appointments and phone call tasks require a due time. Maintains `lead_activities`
    and `activity_receipts`.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("lead_activity_load") as run:
        leads = get_lead_batch(run, read_table(spark, source, "lead_records", landed))
        changes = run.unseen(
            read_table(spark, source, "lead_changes", landed), "message_id"
        )
        receipt_upsert = run.upsert(RECEIPTS, get_latest_receipts(changes))
        validated = run.stage(
            validate_activities(changes, leads.known, read_links(spark, source))
        )
        run.quarantine(validated)

        new_receipts = receipt_upsert.result()
        receipts = anti_join(run.read(RECEIPTS), new_receipts, RECEIPTS.key).union(
            new_receipts
        )
        confirmed_activities = semi_join(
            run.read(ACTIVITIES), new_receipts, RECEIPTS.key
        ).drop("crm_activity_id")
        activities_to_upsert = confirmed_activities.union(
            filter_accepted(validated).select(*confirmed_activities.columns)
        )
        run.upsert(
            ACTIVITIES, lookup_join(activities_to_upsert, receipts, RECEIPTS.key)
        )

    created = warehouse.read(ACTIVITIES).withColumn("outcome", lit("created"))
    rejected = warehouse.read("lead_activity_load_quarantine").withColumnRenamed(
        "reason", "outcome"
    )
    return created.unionByName(rejected, allowMissingColumns=True).select(
        "message_id", "outcome", "activity_type", "due_at", "crm_activity_id"
    )
