"""Maintain the inventory table from full stock snapshots.

A snapshot is one dealer's stock list, exported at `feed_at` and delivered at `landed_at`. It is applied
only if it was exported after every previously delivered snapshot. Its vehicles are marked as on the lot;
the dealer's other vehicles are soft-deleted by setting `on_lot` to false.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, lit

from forecourt.functions.base import alias_columns
from forecourt.functions.text import empty_to_null
from forecourt.operators.filters import Filters, apply_filters
from forecourt.operators.joins import semi_join, anti_join, lookup_join
from forecourt.operators.merge import MergePolicy, merge_versions, merge
from forecourt.operators.ordered import running_max, aggregate_preceding_rows
from forecourt.operators.paging import FULL_PAGE, paginate
from forecourt.operators.rules import (
    filter_accepted,
    first_matching_rule,
    validate_rows,
)
from forecourt.plans.inventory.catalog import (
    STOCK_LIST_KEY,
    VEHICLE_IDENTITY,
    fill_identity_nulls,
)
from forecourt.plans.inventory.stock_formats import (
    parse_stock_json,
    explode_json_vehicles,
    stock_row_columns,
)
from forecourt.sources.documents import LINEAGE_COLUMNS
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.links import with_link
from forecourt.sources.tables import read_feed, read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

SNAPSHOT_KEY = ("dealer_code", "feed_at", "landed_at")
# When timestamps tie, snapshots from `inventory_rows` ('csv') sort before those from JSON files.
LIST_KEY = (*SNAPSHOT_KEY, "source", "file_id")
VEHICLE_KEY = ("link_id", *VEHICLE_IDENTITY)
# The `source` value of vehicles loaded from marketplace events. Snapshots neither match nor soft-delete them.
MARKETPLACE_SOURCE = "market"

_VEHICLE_COLUMNS = "vehicle_id bigint, link_id bigint, vin string, model string, stock_no string, odometer string"
VEHICLES = Table("inventory_vehicles", _VEHICLE_COLUMNS, key=VEHICLE_KEY)
# Columns from a vehicle's latest record. `source_id` is its row or file ID, and `position` its position in the file.
_LAST_RECORD = Table(
    "inventory_record",
    """source string, source_id bigint, position int, feed_at timestamp, dealer_code string, make string,
    model_year int, mileage int, new_or_used string, certified boolean, list_price double, special_price double,
    colour string, options array<string>, priority_options array<string>, comments string, photo_url string""",
)
INVENTORY = Table(
    "inventory",
    f"{_VEHICLE_COLUMNS}, row_id bigint, first_feed_at timestamp, on_lot boolean, {_LAST_RECORD.columns}, page_url string",
    key=["vehicle_id"],
)
LATEST_LISTS = Table(
    "latest_stock_lists", "link_id bigint, latest_feed_at timestamp", key=["link_id"]
)


class Stock(NamedTuple):
    """Snapshots keyed by `LIST_KEY`, and their `vehicles`. A snapshot may have no vehicles."""

    lists: DataFrame
    vehicles: DataFrame

    def union(self, other: "Stock") -> "Stock":
        return Stock(
            *[
                left.unionByName(right, allowMissingColumns=True)
                for left, right in zip(self, other)
            ]
        )


class SnapshotLoadResult(NamedTuple):
    """A run's classified snapshots and the inventory rows it upserted."""

    snapshots: DataFrame
    inventory: DataFrame


def build_stock_from_rows(rows: DataFrame) -> Stock:
    """Build snapshots from stock-list rows, preserving the raw values of the identity columns and `make`."""
    rows = rows.selectExpr(
        "*", "'csv' AS source", "0L AS file_id", "row_id AS source_id", "1 AS position"
    )
    columns = stock_row_columns() | {
        name: name for name in (*VEHICLE_IDENTITY, "make", "source_id", "position")
    }
    return Stock(
        rows.select(*LIST_KEY).distinct(),
        rows.select(*LIST_KEY, *alias_columns(columns)),
    )


def ingest_json_stock(run: Run, files: DataFrame) -> Stock:
    """Build snapshots from unprocessed JSON files, quarantining those without a vehicle list."""
    feeds = parse_stock_json(run.unseen(files, "file_id", ledger=f"{run.job}_files"))
    feeds = run.stage(validate_rows(feeds, no_vehicle_list=isnull("vehicles")))
    run.quarantine(feeds.select(*LINEAGE_COLUMNS, "reason"))
    source_columns = {
        "source": lit("json"),
        "source_id": col("file_id"),
        "feed_at": col("received_at"),
    }
    vehicle_columns = {
        "photo_url": empty_to_null("photo_url"),
        "model": lit(""),
        "odometer": lit(""),
    }
    vehicles = filter_accepted(explode_json_vehicles(feeds)).withColumns(
        source_columns | vehicle_columns
    )
    return Stock(
        filter_accepted(feeds).withColumns(source_columns).select(*LIST_KEY), vehicles
    )


def classify_snapshots(
    snapshots: DataFrame, links: DataFrame, latest_feed_times: DataFrame
) -> DataFrame:
    """Add each snapshot's `outcome` and `previous_feed_at`, the export time of the preceding applied snapshot."""
    order_by = ["landed_at", "feed_at", "source", "file_id"]
    with_running_max = aggregate_preceding_rows(
        with_link(snapshots, links, "inventory"),
        ["dealer_code"],
        order_by,
        newest=running_max("feed_at"),
    )
    with_previous = lookup_join(
        with_running_max, latest_feed_times, ["link_id"]
    ).withColumn("previous_feed_at", greatest("newest", "latest_feed_at"))
    outcome = first_matching_rule(
        no_dealer=col("link_id").isNull(), stale=expr("feed_at <= previous_feed_at")
    )
    return with_previous.select(
        *LIST_KEY,
        "link_id",
        "previous_feed_at",
        outcome.otherwise("applied").alias("outcome"),
    )


def get_applied_vehicles(vehicles: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the vehicles in applied snapshots, with their dealer's `link_id`."""
    applied = snapshots.where("outcome = 'applied'").drop("outcome")
    return lookup_join(fill_identity_nulls(vehicles), applied, LIST_KEY, "inner")


def get_latest_feed_times(snapshots: DataFrame) -> DataFrame:
    """Return the export time of the latest applied snapshot for each `link_id`."""
    return (
        snapshots.where("outcome = 'applied'")
        .groupBy("link_id")
        .agg(F.max("feed_at").alias("latest_feed_at"))
    )


def compute_inventory_changes(
    vehicles: DataFrame, snapshots: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Return the new state of the vehicles that the applied snapshots insert, update or soft-delete."""
    policy = MergePolicy(
        latest=_LAST_RECORD.schema.names, first=["first_feed_at", "page_url"]
    )
    versions = _LAST_RECORD.completed(get_applied_vehicles(vehicles, snapshots))
    versions = versions.selectExpr(
        "*", "feed_at AS first_feed_at", "string(NULL) AS page_url"
    )
    changed = incoming = merge_versions(
        versions, VEHICLE_KEY, ["feed_at", "source_id", "position"], policy
    )
    latest_feed_times = get_latest_feed_times(snapshots)
    if stored is not None:
        existing = stored.where(col("source") != MARKETPLACE_SOURCE).select(
            *incoming.columns, "on_lot"
        )
        delisted = anti_join(
            semi_join(existing.where("on_lot"), latest_feed_times, ["link_id"]),
            incoming,
            VEHICLE_KEY,
        )
        changed = merge(
            existing.drop("on_lot"), incoming, VEHICLE_KEY, policy
        ).unionByName(delisted.drop("on_lot"))
    return lookup_join(changed, latest_feed_times, ["link_id"], "inner").withColumn(
        "on_lot", expr("feed_at = latest_feed_at")
    )


def upsert_inventory(run: Run, vehicles: DataFrame) -> DataFrame:
    """Upsert full vehicle records. Those not from a stock-list row use their negated `vehicle_id` as `row_id`."""
    row_id = expr("if(source = 'csv', source_id, -vehicle_id)")
    return run.upsert(INVENTORY, vehicles.withColumn("row_id", row_id)).result()


def apply_snapshots(run: Run, stock: Stock, links: DataFrame) -> SnapshotLoadResult:
    """Apply complete, previously unprocessed snapshots to the inventory."""
    snapshots = run.stage(
        classify_snapshots(stock.lists, links, run.read(LATEST_LISTS))
    )
    run.report(
        "skipped", snapshots.where("outcome <> 'applied'").select(*LIST_KEY, "outcome")
    )
    run.upsert(LATEST_LISTS, get_latest_feed_times(snapshots))
    changed = run.stage(
        compute_inventory_changes(stock.vehicles, snapshots, run.stored(INVENTORY))
    )
    return SnapshotLoadResult(
        snapshots,
        upsert_inventory(run, run.resolve_ids(VEHICLES, changed, "vehicle_id")),
    )


def read_current_inventory(
    spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    """Read the inventory from `target`, or compute it from all stock-list rows if no target is given."""
    if target:
        return Warehouse.existing(spark, target).read(INVENTORY)
    stock = build_stock_from_rows(read_table(spark, source, "inventory_rows"))
    snapshots = materialize(
        classify_snapshots(
            stock.lists, read_links(spark, source), LATEST_LISTS.empty(spark)
        )
    )
    return compute_inventory_changes(stock.vehicles, snapshots, None).withColumnRenamed(
        "source_id", "row_id"
    )


def inventory_snapshot_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Apply newly landed snapshots: skip stale ones, upsert the listed vehicles and soft-delete the rest.

    Reads `inventory_rows`. Maintains `inventory_vehicles`, whose IDs are stable, and `inventory`, and
    reports snapshots that are stale or from unknown dealers. Returns the inventory.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("inventory_snapshot_load") as run:
        rows = run.unseen_rows(
            read_table(spark, source, "inventory_rows", landed, folder),
            STOCK_LIST_KEY,
            "row_id",
        )
        apply_snapshots(run, build_stock_from_rows(rows), read_links(spark, source))
    state_columns = [
        "row_id",
        "feed_at",
        "first_feed_at",
        "list_price",
        "model_year",
        "on_lot",
    ]
    return warehouse.read(INVENTORY).select(*VEHICLE_KEY, *state_columns)


def inventory_json_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Apply JSON stock feeds to the inventory using the same rules as stock lists, and return the inventory.

    Each file in the `stock_json` feed is one snapshot, so an empty list soft-deletes the dealer's entire stock.
    These feeds have no model or odometer. Unreadable and misnamed files are quarantined; skipped files are reported.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("inventory_json_load") as run:
        stock = ingest_json_stock(
            run, read_feed(spark, source, "stock_json", landed, folder)
        )
        apply_snapshots(run, stock, read_links(spark, source))
    return warehouse.read(INVENTORY).select(
        "link_id",
        "vin",
        "stock_no",
        "feed_at",
        "first_feed_at",
        "list_price",
        "model_year",
        "on_lot",
    )


def inventory_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    dealer_code: str | None = None,
    vin: str | None = None,
    on_lot: bool | None = None,
    page_size: int = FULL_PAGE,
) -> DataFrame:
    """Filter and paginate each dealer's vehicles in `first_feed_at` order; filters set to None are ignored.

    Reads the `inventory` table. Page size is capped at 1000 vehicles.
    """
    filter_args = {"dealer_code": dealer_code, "vin": vin, "on_lot": on_lot}
    filters: Filters = {
        name: value for name, value in filter_args.items() if value is not None
    }
    output_columns = ["vin", "stock_no", "list_price", "feed_at"]
    matches = apply_filters(
        read_current_inventory(spark, source, target), filters, strict=True
    )
    matches = materialize(
        matches.select("link_id", "row_id", "first_feed_at", *output_columns)
    )
    pages = paginate(
        matches, ["link_id"], ["first_feed_at", "row_id"], min(page_size, FULL_PAGE)
    )
    dealers = read_links(spark, source).select("link_id", "dealer_name", "partner")
    return lookup_join(pages, dealers, ["link_id"], "inner").select(
        "row_id",
        "link_id",
        "page",
        "total_records",
        "total_pages",
        "has_next_page",
        *output_columns,
        "dealer_name",
        "partner",
    )
