"""Streaming ingestion of dealer inventory snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, lit

from forecourt.operators.joins import lookup_join
from forecourt.plans.inventory.catalog import (
    STOCK_LIST_KEY,
    VEHICLE_IDENTITY,
    fill_identity_nulls,
)
from forecourt.plans.inventory.snapshots import (
    INVENTORY,
    MARKETPLACE_SOURCE,
    SNAPSHOT_KEY,
    VEHICLE_KEY,
    SnapshotLoadResult,
    apply_snapshots,
    build_stock_from_rows,
)
from forecourt.sources.tables import read_links
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.streaming.runner import IngestConfig, StreamJob

LOAD_LOG = Table(
    "inventory_load_log",
    """dealer_code string, feed_at timestamp, landed_at timestamp, outcome string, listed bigint, inserted bigint,
    updated bigint, retired bigint""",
)


def build_load_log(
    rows: DataFrame, load_result: SnapshotLoadResult, previous_inventory: DataFrame
) -> DataFrame:
    """Return each snapshot's outcome and vehicle counts, even if a batch has several snapshots per dealer.

    Vehicles in the preceding snapshot are added to each snapshot as expected rows. A single aggregation
    then separates the listed vehicles from the retired ones, which were expected but are missing.
    """
    snapshots = load_result.snapshots
    listed = lookup_join(
        fill_identity_nulls(rows).select(*SNAPSHOT_KEY, *VEHICLE_IDENTITY),
        snapshots,
        SNAPSHOT_KEY,
    )
    listing_exprs = [*VEHICLE_KEY, "feed_at AS previous_feed_at"]
    stored_listings = previous_inventory.where("on_lot").selectExpr(*listing_exprs)
    listings = (
        listed.where("outcome = 'applied'")
        .selectExpr(*listing_exprs)
        .union(stored_listings)
    )
    expected = lookup_join(
        listings,
        snapshots.where("outcome = 'applied'"),
        ["link_id", "previous_feed_at"],
        "inner",
    )

    group_cols = [*SNAPSHOT_KEY, "link_id", "outcome"]
    counts = (
        listed.withColumn("is_listed", lit(True))
        .unionByName(expected.withColumn("is_listed", lit(False)))
        .groupBy(*group_cols, *VEHICLE_IDENTITY)
        .agg(bool_or("is_listed").alias("is_listed"))
        .groupBy(*group_cols)
        .agg(
            expr("count_if(is_listed) AS listed"),
            expr("count_if(NOT is_listed) AS retired"),
        )
    )
    insert_counts = load_result.inventory.groupBy(
        "link_id", col("first_feed_at").alias("feed_at")
    ).count()
    return lookup_join(counts, insert_counts, ["link_id", "feed_at"]).selectExpr(
        "*",
        "if(outcome = 'applied', nvl(count, 0), 0) AS inserted",
        "if(outcome = 'applied', listed - nvl(count, 0), 0) AS updated",
    )


def inventory_stream_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    config: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Update the inventory as snapshots land, and log each snapshot's changes or why it was skipped.

    Each batch uses the same steps and target tables as `inventory_snapshot_load`. Maintains and returns
    `inventory_load_log`, which counts the vehicles listed, inserted, updated and retired per snapshot.
    """
    links = read_links(spark, source)

    def process_batch(run: Run, batch: DataFrame) -> None:
        rows = run.unseen_rows(batch, STOCK_LIST_KEY, "row_id")
        existing = run.read(INVENTORY).where(col("source") != MARKETPLACE_SOURCE)
        run.append(
            LOAD_LOG,
            build_load_log(
                rows, apply_snapshots(run, build_stock_from_rows(rows), links), existing
            ),
        )

    job = StreamJob("inventory_snapshot_load", "inventory_rows", process_batch)
    return job.run(spark, source, target, config).read(LOAD_LOG)
