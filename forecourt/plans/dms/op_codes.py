"""Each link's catalog of operation codes, and which repair orders use which entry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    expr,
    lit,
    sort_array,
    when,
)

from forecourt.functions.text import is_non_empty
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import lookup_join
from forecourt.sources.landing import ALL_TIME, FILE_ORDER, LandingRange
from forecourt.sources.links import join_dms_links
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.warehouse import Warehouse

OP_CODES = Table(
    "op_codes",
    "op_code_id bigint, link_id bigint, op_code string, op_desc string, only_for string",
    key=("link_id", "op_code", "op_desc", "only_for"),
)
ORDER_OP_CODES = Table(
    "repair_order_op_codes",
    "link_id bigint, ro_no string, op_code_id bigint, first_file_id bigint",
    key=("link_id", "ro_no", "op_code_id"),
)


def only_for(delivery_col: str) -> Column:
    """Build the `only_for` key, which scopes an entry with a null code or description to a single delivery.

    Such entries can't be matched across deliveries. The key is null for all other entries.
    """
    return when(
        expr("op_code IS NULL OR op_desc IS NULL"),
        concat(lit(f"{delivery_col}="), col(delivery_col)),
    )


def with_op_code_ids(run: Run, operations: DataFrame) -> DataFrame:
    """Insert any missing catalog entries, and add `op_code_id` to each row of `operations`."""
    return run.resolve_ids(OP_CODES, operations, "op_code_id")


def collect_codes_by_key(
    df: DataFrame, key: Sequence[str], code_col: str, output_col: str
) -> DataFrame:
    """Collect the distinct non-empty codes for each key into a sorted array, to avoid fan-out in later joins."""
    non_empty_codes = df.where(is_non_empty(code_col)).select(*key, code_col)
    return non_empty_codes.groupBy(*key).agg(
        sort_array(collect_set(code_col)).alias(output_col)
    )


def apply_order_op_codes(run: Run, lines: DataFrame, links: DataFrame) -> None:
    """Map orders to the catalog entries on their lines. Only missing rows are inserted, so this is idempotent."""
    entries = lines.where(is_non_empty("ro_no")).withColumn(
        "only_for", only_for("file_id")
    )
    dedupe_key = ["dealer_code", "ro_no", "op_code", "op_desc", "only_for"]
    deduped = first_per_key(entries, dedupe_key, FILE_ORDER).select(
        *dedupe_key, col("file_id").alias("first_file_id")
    )
    run.insert_missing(
        ORDER_OP_CODES, with_op_code_ids(run, run.stage(join_dms_links(deduped, links)))
    )


def read_stored_order_codes(warehouse: Warehouse) -> DataFrame:
    """Return one row per order and catalog entry, with the entry's code and description."""
    catalog = warehouse.read(OP_CODES).drop("only_for")
    return lookup_join(
        warehouse.read(ORDER_OP_CODES), catalog, ["link_id", "op_code_id"], "inner"
    )


def repair_order_op_code_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Incrementally load the operation code catalog and its order mappings, and count the orders for each entry.

    An entry is a code and description for one link. Writes to `op_codes` and `repair_order_op_codes`, both
    insert-only: later files never remove rows. Returns one row per order and entry.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("repair_order_op_code_load") as run:
        lines = run.unseen_rows(
            read_table(spark, source, "ro_lines", landed),
            ["file_id"],
            "line_no",
            whole=False,
        )
        apply_order_op_codes(run, lines, read_links(spark, source, target))
    order_counts = (
        warehouse.read(ORDER_OP_CODES)
        .groupBy("op_code_id")
        .agg(count("*").alias("orders_with_code"))
    )
    return lookup_join(
        read_stored_order_codes(warehouse), order_counts, ["op_code_id"], "inner"
    ).select(
        "link_id",
        "ro_no",
        "op_code",
        "op_desc",
        "op_code_id",
        "first_file_id",
        "orders_with_code",
    )
