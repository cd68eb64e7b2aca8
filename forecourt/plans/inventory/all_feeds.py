"""Consolidate stock lists, JSON feeds and marketplace events into one inventory with options and page links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from forecourt.functions import lists
from forecourt.functions.text import empty_to_null
from forecourt.operators.joins import anti_join, lookup_join
from forecourt.operators.merge import MergePolicy
from forecourt.plans.inventory.catalog import STOCK_LIST_KEY
from forecourt.plans.inventory.exports import export_stored_inventory
from forecourt.plans.inventory.listings import (
    LISTINGS,
    OPTION_CACHE,
    listing_event_load,
    listing_option_enrichment,
)
from forecourt.plans.inventory.page_links import ingest_new_link_lines, update_links
from forecourt.plans.inventory.snapshots import (
    INVENTORY,
    MARKETPLACE_SOURCE,
    VEHICLES,
    apply_snapshots,
    ingest_json_stock,
    build_stock_from_rows,
    upsert_inventory,
)
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.tables import read_feed, read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.warehouse import Warehouse

# The latest page link record per key, retained for vehicles that are listed after the record arrives.
LATEST_PAGE_LINKS = Table(
    "last_page_links",
    """dealer_code string, vin string, stock_no string,
    link struct<landed_at:timestamp, file_id:bigint, line_no:int, photo:string, page:string>""",
    key=("dealer_code", "vin", "stock_no"),
)

_RESULT_COLUMNS = """
    source source_id position link_id vin stock_no make model model_year list_price colour options photo_url page_url
    on_lot""".split()


def upsert_listings(run: Run) -> None:
    """Upsert marketplace vehicles whose latest event or cached options are not yet reflected in the inventory."""
    listings = lookup_join(run.read(LISTINGS), run.read(OPTION_CACHE), ["spec_code"])
    listings = listings.withColumnsRenamed(
        {"file_id": "source_id", "exterior_colour": "colour"}
    )
    current = run.read(INVENTORY).where(col("source") == MARKETPLACE_SOURCE)
    changed = run.stage(
        anti_join(
            listings, current, [*LISTINGS.key, "source_id", "options"], null_safe=True
        )
    )

    # Marketplace vehicles are identified by VIN alone. Their null key columns prevent collisions with stock list vehicles.
    vehicle_ids = run.resolve_ids(
        VEHICLES,
        VEHICLES.completed(changed.select(*LISTINGS.key)).drop("vehicle_id"),
        "vehicle_id",
    )
    vehicles = changed.join(
        vehicle_ids.select(*LISTINGS.key, "vehicle_id"), list(LISTINGS.key)
    )
    column_exprs = {
        "source": lit(MARKETPLACE_SOURCE),
        "position": lit(1),
        "mileage": col("mileage").try_cast("int"),
    }
    upsert_inventory(run, INVENTORY.completed(vehicles.withColumns(column_exprs)))


def upsert_page_links(run: Run, files: DataFrame) -> None:
    """Update each vehicle's URLs from its latest matching page link record, writing only changed rows."""
    new_lines = run.stage(ingest_new_link_lines(run, files))
    run.merge(LATEST_PAGE_LINKS, new_lines, ["link"], MergePolicy(greatest=["link"]))
    urls = struct("photo_url", "page_url")
    updated = update_links(
        run.read(INVENTORY).withColumn("before", urls),
        new_lines.union(run.read(LATEST_PAGE_LINKS)),
    )
    run.upsert(INVENTORY, updated.where(col("before") != urls))


def inventory_all_feeds_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Load all feeds into a consolidated inventory with options and page links, and export the on-lot vehicles.

    Stock lists and JSON feeds form one sequence of snapshots per dealer, using the rules of
    `inventory_snapshot_load`. Marketplace vehicles are tracked independently of those snapshots. Each step commits
    atomically, and a rerun completes any steps left by an interrupted run. Writes `stored_inventory_exports` and
    returns `inventory`.
    """
    warehouse = Warehouse(spark, target)
    links = read_links(spark, source)
    with warehouse.run("inventory_all_feeds_load") as run:
        new_rows = run.unseen_rows(
            read_table(spark, source, "inventory_rows", landed),
            STOCK_LIST_KEY,
            "row_id",
        )
        json_stock = ingest_json_stock(
            run, read_feed(spark, source, "stock_json", landed)
        )
        apply_snapshots(run, build_stock_from_rows(new_rows).union(json_stock), links)
    listing_event_load(spark, source, warehouse.root, landed)
    listing_option_enrichment(spark, source, warehouse.root, landed)
    with warehouse.run("inventory_listings") as run:
        upsert_listings(run)
    with warehouse.run("inventory_page_links") as run:
        upsert_page_links(run, read_feed(spark, source, "page_links", landed))
    with warehouse.run("stored_inventory_export") as run:
        export_stored_inventory(run, run.read(INVENTORY), links)
    output_exprs = {
        name: empty_to_null(name)
        for name in ("vin", "stock_no", "make", "model", "colour")
    }
    return (
        warehouse.read(INVENTORY)
        .withColumns(output_exprs | {"options": lists.null_to_empty_array("options")})
        .select(*_RESULT_COLUMNS)
    )
