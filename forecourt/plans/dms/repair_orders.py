"""Load and maintain the shared repair order table.

Dealers resend an order whenever it changes, often with missing fields. An order's first line in each
file is one version of that order. Nulls in a later version never overwrite earlier dates, advisor,
total or comments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.types import StructType

from forecourt.functions.numbers import to_int, to_number
from forecourt.functions.text import empty, is_non_empty, extract_labelled_digits
from forecourt.functions.times import to_date
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import semi_join
from forecourt.operators.merge import MergePolicy, merge_versions
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.plans.dms.catalog import CONSUMER_SCHEMA, VEHICLE_SCHEMA
from forecourt.sources.landing import ALL_TIME, FILE_ORDER, SOURCE_ORDER, LandingRange
from forecourt.sources.links import get_active_links, join_dms_links
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.warehouse import Warehouse

ORDER_KEY = ("link_id", "ro_no")
_BASE_ORDER_SCHEMA = """
    link_id bigint, ro_no string, repair_order_id bigint, open_date date, close_date date, advisor string,
    total_amount double, comments string, customer_no string, vin string, versions bigint, last_file_id bigint"""
REPAIR_ORDERS = Table(
    "repair_orders",
    f"""{_BASE_ORDER_SCHEMA}, last_source string, only_for bigint, opened_at timestamp, closed_at timestamp,
    consumer_amount double, warranty_amount double, internal_amount double, order_cost double, pay_types string,
    recommendations array<string>""",
    # An imported order without an order number can't be matched later, so `only_for` keys it by import ID.
    key=(*ORDER_KEY, "only_for"),
)
# One row per version. An order's current rows match its key, `last_source` and `last_file_id`.
VERSION_KEY = (*ORDER_KEY, "source", "file_id")
_VERSION_SCHEMA = (
    "link_id bigint, ro_no string, source string, file_id bigint, position int"
)
ORDER_CONSUMERS = Table(
    "repair_order_consumers",
    f"consumer_id bigint, {_VERSION_SCHEMA}, {CONSUMER_SCHEMA}",
)
ORDER_VEHICLES = Table(
    "repair_order_vehicles", f"vehicle_id bigint, {_VERSION_SCHEMA}, {VEHICLE_SCHEMA}"
)
VERSION_TABLES = {"consumer": ORDER_CONSUMERS, "vehicle": ORDER_VEHICLES}
ORDER_POLICY = MergePolicy(
    latest=["customer_no", "vin", "last_source", "last_file_id"],
    latest_known=["open_date", "close_date", "advisor", "total_amount", "comments"],
    total=["versions"],
)
_VERSION_OR_LINE_KEY = ("file_id", *ORDER_KEY, "rejected_line_no")


def build_order_versions(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Return one typed row per order version and dealer link.

    Lines from dealers with no active link in `links` are filtered out before the shuffle.
    """
    linked_lines = semi_join(
        lines.where(is_non_empty("ro_no")),
        get_active_links(links, "dms"),
        ["dealer_code"],
    )
    first_lines = first_per_key(
        linked_lines, ["file_id", "dealer_code", "ro_no"], ["line_no"]
    )
    return join_dms_links(_build_typed_versions(first_lines), links)


def build_versions_and_rejects(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Return the order versions plus each distinct rejected line, with its full record in `line` and a `reason`.

    The lines are by far the largest input, so a single pass feeds both the tables and the quarantine.
    """
    joined = join_dms_links(lines, links, "left")
    validated = validate_rows(
        joined, no_order_number=empty("ro_no"), unknown_dealer=col("link_id").isNull()
    )
    is_rejected = col("reason").isNotNull()
    # Key rejected lines by line number instead of link, so each is kept exactly once.
    keyed = validated.withColumns(
        {
            "link_id": when(~is_rejected, col("link_id")),
            "rejected_line_no": when(is_rejected, col("line_no")),
        }
    )
    deduped = first_per_key(keyed, _VERSION_OR_LINE_KEY, ["line_no"])
    return _build_typed_versions(
        deduped.withColumn("line", when(is_rejected, struct(*lines.columns)))
    )


def filter_unprocessed_versions(run: Run, validated: DataFrame) -> DataFrame:
    """Return the versions and rejected lines that no loader has processed, directly or via the unified zone.

    The ledger tracks them individually, so the remaining lines of a file can arrive in a later run.
    """
    return run.unseen(
        validated, "source", *_VERSION_OR_LINE_KEY, ledger="repair_order_inputs"
    )


def apply_order_lines(run: Run, lines: DataFrame, links: DataFrame) -> None:
    """Merge unprocessed versions into the order, consumer and vehicle tables, and quarantine rejected lines."""
    unprocessed = filter_unprocessed_versions(
        run, run.stage(build_versions_and_rejects(lines, links))
    )
    run.quarantine(unprocessed.select("line.*", "reason"))
    apply_versions(run, filter_accepted(unprocessed), ORDER_POLICY)


def apply_versions(run: Run, versions: DataFrame, policy: MergePolicy) -> None:
    """Merge versions into the order table, and append a consumer row and a vehicle row for each version."""
    orders = run.merge(
        REPAIR_ORDERS, versions, SOURCE_ORDER, policy, id_column="repair_order_id"
    )
    run.expect_rows(
        orders, versions.select(*REPAIR_ORDERS.key).distinct(), "repair orders"
    )
    for name, table in VERSION_TABLES.items():
        run.expect_rows(
            run.append(table, table.completed(versions), f"{name}_id"),
            versions,
            f"{name} rows",
        )


def with_version_metadata(orders: DataFrame) -> DataFrame:
    """Add lineage columns, the `only_for` key and a version count to orders that have `source` and `file_id`."""
    metadata_exprs = [
        "source AS last_source",
        "file_id AS last_file_id",
        "if(ro_no IS NULL, file_id, NULL) AS only_for",
    ]
    return orders.selectExpr("*", *metadata_exprs, "1L AS versions")


def get_current_orders(
    spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    """Return the orders stored in `target`, or compute them from all of `source` if no target is given."""
    if target:
        return Warehouse.existing(spark, target).read(REPAIR_ORDERS)
    versions = build_order_versions(
        read_table(spark, source, "ro_lines"), read_links(spark, source)
    )
    return merge_versions(versions, ORDER_KEY, SOURCE_ORDER, ORDER_POLICY)


def repair_order_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Upsert newly landed repair orders for each of their dealer's links, and return the table.

    Dates, advisor, total and comments keep their latest non-null value, while customer and VIN come from
    the latest version, regardless of the order in which ranges are loaded. Reads `ro_lines` and writes to
    `repair_orders`, `repair_order_consumers` and `repair_order_vehicles`. Fails if the row count written
    to any of them differs from the expected count.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("repair_order_load") as run:
        lines = read_table(spark, source, "ro_lines", landed, folder)
        apply_order_lines(run, lines, read_links(spark, source, target))
    return warehouse.read(REPAIR_ORDERS).select(
        *StructType.fromDDL(_BASE_ORDER_SCHEMA).names
    )


def repair_order_replay(
    spark: SparkSession, source: str, target: str | None = None, *, landed: LandingRange
) -> DataFrame:
    """Replay a landing range onto the table, and return totals and close dates from before and after.

    This is meant for repairing the table after a faulty load, so replayed values overwrite even newer ones.
    It adds no orders or versions. If the warehouse has no order table yet, a full load runs first.
    """
    root = Warehouse(spark, target).root
    if Warehouse(spark, root).stored(REPAIR_ORDERS) is None:
        repair_order_load(spark, source, root)
    with Warehouse(spark, root).run("repair_order_replay") as run:
        before = run.read(REPAIR_ORDERS)
        versions = build_order_versions(
            read_table(spark, source, "ro_lines", landed),
            read_links(spark, source, target),
        )
        loaded_versions = versions.join(
            run.read(ORDER_VEHICLES), list(VERSION_KEY), "left_semi"
        )
        replay_versions = run.stage(loaded_versions.withColumn("versions", lit(0)))
        after = run.merge(
            REPAIR_ORDERS, replay_versions, SOURCE_ORDER, ORDER_POLICY, overrule=True
        ).result()

    def select_snapshot(orders: DataFrame, suffix: str) -> DataFrame:
        return orders.selectExpr(
            *ORDER_KEY,
            f"total_amount AS total_{suffix}",
            f"close_date AS close_{suffix}",
        )

    return (
        select_snapshot(before, "before")
        .join(select_snapshot(after, "after"), list(ORDER_KEY))
        .selectExpr(
            *ORDER_KEY,
            "total_before",
            "total_after",
            "close_before",
            "close_after",
            "NOT (total_before <=> total_after AND close_before <=> close_after) AS changed",
        )
    )


def repair_order_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace each order to its latest source line, and its stored total to the file that supplied it.

    Use this to explain a stored total that is missing from the dealer's latest file: `differs` flags
    orders whose total was carried forward because the latest version had none.
    """
    versions = build_order_versions(
        read_table(spark, source, "ro_lines"), read_links(spark, source)
    ).withColumns(
        {
            "stored_total": col("total_amount"),
            "total_file_id": expr("if(total_amount IS NULL, NULL, file_id)"),
        }
    )
    policy = MergePolicy(
        latest=["file_id", "line_no", "landed_at", "ro_total", "total_amount"],
        latest_known=["stored_total", "total_file_id"],
    )
    return merge_versions(versions, ORDER_KEY, FILE_ORDER, policy).selectExpr(
        *ORDER_KEY,
        "file_id AS source_file_id",
        "line_no AS source_line_no",
        "landed_at AS source_landed_at",
        "ro_total AS source_total",
        "stored_total",
        "total_file_id",
        "NOT (stored_total <=> total_amount) AS differs",
    )


def _build_typed_versions(first_lines: DataFrame) -> DataFrame:
    column_exprs = {
        "open_date": to_date("open_date"),
        "close_date": to_date("close_date"),
        # An empty total means the order has no charges, whereas null means the total is unknown.
        "total_amount": when(col("ro_total") == "", 0.0).otherwise(
            to_number("ro_total")
        ),
        "cell_phone": extract_labelled_digits("phones", "Cell:"),
        "home_phone": extract_labelled_digits("phones", "Home:"),
        "model_year": to_int("model_year"),
        "mileage": to_int("mileage").cast("bigint"),
        "source": lit("ro_lines"),
        "position": col("line_no"),
    }
    typed_lines = first_lines.withColumns(column_exprs).withColumnRenamed(
        "zip", "postal_code"
    )
    return with_version_metadata(typed_lines.drop("op_code", "op_desc", "phones"))
