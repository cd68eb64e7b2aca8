"""Export each dealer's current stock to files for partners and products.

Downstream consumers expect one file per dealer. File size is bounded by the dealer's current stock and does not
grow with history.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    explode,
    get,
    isnull,
    split,
    struct,
    when,
)

from forecourt.functions.base import alias_columns
from forecourt.functions.text import (
    empty,
    is_non_empty,
    null_to_empty,
    empty_to_null,
    matches_keyword,
)
from forecourt.operators.dedupe import first_per_key, last_per_key
from forecourt.operators.joins import lookup_join
from forecourt.operators.mapping import apply_mapping
from forecourt.operators.rules import first_matching_rule
from forecourt.plans.inventory.catalog import (
    CERTIFIED_FLAG,
    FLAT_LAYOUT,
    VEHICLE_IDENTITY,
    first_photo,
    list_price,
    new_or_used,
)
from forecourt.plans.inventory.snapshots import SNAPSHOT_KEY
from forecourt.sources.links import get_primary_links, subscriptions, with_link
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.layouts import CSV_WITH_HEADER, FolderOutput
from forecourt.storage.run import Run
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

PRODUCTS = ("merch", "sales", "chat")
# The flat layout, with overrides for headers that are read from export-formatted columns.
EXPORT_LAYOUT = FLAT_LAYOUT | {
    "DealerId": "export_dealer_id",
    "Mileage": "odometer",
    "IsNew": "is_new",
    "FactoryCertified": "factory_certified",
    "OptionDescription": "option_description",
}

PARTNER_EXPORTS = FolderOutput(
    "inventory_exports",
    ["partner", "dealer_code"],
    "csv",
    CSV_WITH_HEADER,
    one_file=True,
)
PRODUCT_EXPORTS = FolderOutput(
    "inventory_syndication",
    ["product", "dealer_code"],
    "csv",
    CSV_WITH_HEADER,
    one_file=True,
)
STORED_EXPORTS = replace(PARTNER_EXPORTS, name="stored_inventory_exports")
LEGACY_EXPORTS = replace(
    PRODUCT_EXPORTS,
    name="inventory_with_legacy_ids",
    by=["product", "dealer_code", "file_name"],
)


def get_current_stock(stock_rows: DataFrame, links: DataFrame) -> DataFrame:
    """Return the vehicles in the first delivery of each active dealer's latest stock list, formatted for export."""
    latest_snapshots = first_per_key(
        stock_rows.select(*SNAPSHOT_KEY).distinct(),
        ["dealer_code"],
        [desc("feed_at"), "landed_at"],
    )
    # Materialize so Spark knows this side of the join is small and avoids shuffling the full stock list history.
    active_snapshots = materialize(
        with_link(latest_snapshots, links, "inventory", "inner", partner="partner")
    )
    current_rows = lookup_join(stock_rows, active_snapshots, SNAPSHOT_KEY, "inner")
    vehicle_key = struct(*[null_to_empty(name) for name in VEHICLE_IDENTITY])
    return last_per_key(
        current_rows.withColumn("vehicle", vehicle_key),
        ["dealer_code", "vehicle"],
        ["row_id"],
    ).select(
        "row_id",
        "dealer_code",
        "partner",
        "vin",
        "stock_no",
        "make",
        "model",
        "model_year",
        "odometer",
        "colour",
        "comments",
        *alias_columns(
            {
                "is_new": new_or_used(),
                "list_price": list_price(),
                "photo_url": empty_to_null(first_photo()),
                "option_description": empty_to_null(
                    get(split("spec_codes", r"\|", 2), 1)
                ),
                "factory_certified": when(
                    matches_keyword("certified", "true"), CERTIFIED_FLAG
                ),
            }
        ),
    )


def syndicate_stock(stock: DataFrame, links: DataFrame) -> DataFrame:
    """Fan out the stock to one row per vehicle and subscribed product.

    The chat product identifies dealers by the internal dealer code. The sales product requires
    a VIN, so a missing VIN falls back to the stock number.
    """
    dealer_products = get_primary_links(links, "inventory").select(
        "dealer_code", explode(subscriptions()).alias("product", "id")
    )
    product = col("product")
    syndicated = lookup_join(
        stock, dealer_products.where(product.isin(*PRODUCTS)), ["dealer_code"], "inner"
    )
    needs_vin = (product == "sales") & empty("vin") & is_non_empty("stock_no")
    return syndicated.withColumns(
        {
            "export_dealer_id": when(product == "chat", col("dealer_code")).otherwise(
                col("id")
            ),
            "vin": when(needs_vin, col("stock_no")).otherwise(col("vin")),
        }
    )


def with_legacy_ids(
    syndicated: DataFrame, legacy_ids: DataFrame, marketplace: str
) -> DataFrame:
    """Replace the export dealer id with the vehicle's latest legacy id for merch rows from `marketplace`."""
    join_key = ["dealer_code", "vin"]
    latest_ids = last_per_key(
        legacy_ids.where(is_non_empty("vin")), join_key, ["landed_at", "entry_id"]
    )
    flagged = syndicated.withColumn(
        "needed", (col("product") == "merch") & (col("partner") == marketplace)
    )
    joined = lookup_join(
        flagged,
        latest_ids.selectExpr(*join_key, "true AS needed", "entry_id", "legacy_id"),
        [*join_key, "needed"],
    )
    outcome = first_matching_rule(
        not_needed=~col("needed"), unmatched=isnull("entry_id")
    ).otherwise("matched")
    export_id = when(col("needed"), empty_to_null("legacy_id")).otherwise(
        col("export_dealer_id")
    )
    return joined.withColumns({"outcome": outcome, "export_dealer_id": export_id})


def export_stored_inventory(run: Run, inventory: DataFrame, links: DataFrame) -> None:
    """Export each active dealer's on-lot vehicles from the inventory table, including options and page links."""
    primary_links = get_primary_links(links, "inventory").select("link_id", "partner")
    column_exprs = {
        "export_dealer_id": col("dealer_code"),
        "odometer": col("mileage"),
        "is_new": col("new_or_used"),
        "factory_certified": when(col("certified"), CERTIFIED_FLAG),
        "option_description": array_join("options", "|"),
        "priority_options": array_join("priority_options", "|"),
    }
    stock = lookup_join(
        inventory.where("on_lot"), primary_links, ["link_id"], "inner"
    ).withColumns(column_exprs)
    run.publish(
        STORED_EXPORTS, _apply_export_layout(stock, STORED_EXPORTS), replace=True
    )


def inventory_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each active dealer's stock as one CSV file, overwriting the previous export.

    The stock is the dealer's latest list in `inventory_rows`, deduplicated by vehicle. Writes
    `inventory_exports` in the flat layout, partitioned by partner and dealer, and returns the vehicles.
    """
    stock = materialize(
        get_current_stock(
            read_table(spark, source, "inventory_rows"), read_links(spark, source)
        )
    )
    with Warehouse(spark, target).run("inventory_export") as run:
        export_rows = _apply_export_layout(
            stock.withColumn("export_dealer_id", col("dealer_code")), PARTNER_EXPORTS
        )
        run.publish(PARTNER_EXPORTS, export_rows, replace=True)
    return stock.drop("partner", "model_year", "odometer", "colour", "comments")


def inventory_syndication(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export each dealer's stock to every product it subscribes to, using that product's dealer id.

    Writes `inventory_syndication` in the flat layout, one file per product and dealer, and reports
    dealers whose link has no subscriptions configured. Returns one row per product and vehicle.
    """
    links = read_links(spark, source)
    syndicated = materialize(
        syndicate_stock(
            get_current_stock(read_table(spark, source, "inventory_rows"), links), links
        )
    )
    with Warehouse(spark, target).run("inventory_syndication") as run:
        run.publish(
            PRODUCT_EXPORTS,
            _apply_export_layout(syndicated, PRODUCT_EXPORTS),
            replace=True,
        )
        unconfigured = get_primary_links(links, "inventory").where(
            subscriptions().isNull()
        )
        run.report(
            "unconfigured_dealers",
            unconfigured.select("link_id", "dealer_code", "dealer_name", "metadata"),
        )
    return syndicated.select(
        "product", "row_id", "export_dealer_id", "vin", "stock_no", "list_price"
    )


def inventory_legacy_id_join(
    spark: SparkSession, source: str, target: str | None = None, *, marketplace: str
) -> DataFrame:
    """Syndicate the stock, using the merch product's legacy ids for a marketplace's vehicles.

    `marketplace` is the partner name. Each vehicle is joined to the latest `legacy_ids` entry that matches exactly
    on dealer and VIN; unmatched vehicles get an empty dealer column. Writes `inventory_with_legacy_ids`, one file
    per product and dealer under the subscription's dealer id, and returns one row per product and vehicle.
    """
    links = read_links(spark, source)
    syndicated = syndicate_stock(
        get_current_stock(read_table(spark, source, "inventory_rows"), links), links
    )
    syndicated = syndicated.withColumn("file_name", col("export_dealer_id"))
    syndicated = materialize(
        with_legacy_ids(
            syndicated, read_table(spark, source, "legacy_ids"), marketplace
        )
    )
    with Warehouse(spark, target).run("inventory_legacy_id_join") as run:
        run.publish(
            LEGACY_EXPORTS,
            _apply_export_layout(syndicated, LEGACY_EXPORTS),
            replace=True,
        )
    return syndicated.select(
        "product",
        "row_id",
        "vin",
        "stock_no",
        "list_price",
        "outcome",
        "entry_id",
        "export_dealer_id",
    )


def _apply_export_layout(stock: DataFrame, output: FolderOutput) -> DataFrame:
    return apply_mapping(stock, EXPORT_LAYOUT | {name: name for name in output.by})
