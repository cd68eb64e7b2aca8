"""Load repair orders from the import store, which holds data that dealers migrated from other systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, when

from forecourt.functions.numbers import to_int
from forecourt.functions.text import empty_to_null
from forecourt.functions.times import utc_date
from forecourt.operators.joins import flag_matches, lookup_join
from forecourt.operators.merge import MergePolicy
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.plans.dms.onboarding import (
    SENDER_KEY,
    create_links,
    normalize_dms_links,
    get_known_links,
)
from forecourt.plans.dms.repair_orders import (
    ORDER_CONSUMERS,
    ORDER_KEY,
    ORDER_POLICY,
    ORDER_VEHICLES,
    REPAIR_ORDERS,
    apply_versions,
    with_version_metadata,
)
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.warehouse import Warehouse

# For lineage, imported rows in the shared tables have this source name, with their import ID as `file_id`.
SOURCE = "imported_orders"
OUTCOMES = Table(
    "imported_order_outcomes",
    "import_id bigint, partner string, outcome string, existing_link_id bigint",
)

_MERGE_POLICY = MergePolicy(
    latest=ORDER_POLICY.latest,
    latest_known=[
        "open_date",
        "close_date",
        "opened_at",
        "closed_at",
        "total_amount",
        "pay_types",
        "comments",
    ],
    total=["versions"],
)


def with_sender_links(run: Run, orders: DataFrame, links: DataFrame) -> DataFrame:
    """Add `link_id` to each row, creating missing links for the senders of valid rows.

    Also adds `existing_link_id`, which is set if the sender has an active link in `links`.
    """

    def get_min_link_ids(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*SENDER_KEY).agg(F.min("link_id").alias(output_col))

    new_links = create_links(
        run, filter_accepted(orders).select(*SENDER_KEY).distinct(), links
    )
    active_links = (
        get_known_links(run, links)
        .where("is_active")
        .unionByName(new_links, allowMissingColumns=True)
    )
    existing_link_ids = get_min_link_ids(
        normalize_dms_links(links).where("is_active"), "existing_link_id"
    )
    senders = lookup_join(
        get_min_link_ids(active_links, "link_id"), existing_link_ids, SENDER_KEY
    )
    return lookup_join(
        orders,
        senders.withColumn("link_id", coalesce("existing_link_id", "link_id")),
        SENDER_KEY,
    )


def flag_duplicates(orders: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Flag rows whose order key is already stored or also appears on a valid row with a lower import ID."""
    first_ids = (
        filter_accepted(orders)
        .where("ro_no IS NOT NULL")
        .groupBy(*ORDER_KEY)
        .agg(F.min("import_id").alias("first_id"))
    )
    joined = lookup_join(
        orders,
        flag_matches(first_ids, stored_orders, ORDER_KEY, "is_stored"),
        ORDER_KEY,
    )
    return validate_rows(
        joined, duplicate=F.expr("is_stored OR first_id < import_id")
    ).drop("first_id", "is_stored")


def build_imported_versions(orders: DataFrame) -> DataFrame:
    """Map imported orders to the columns of the shared tables and add version metadata."""
    column_exprs = {
        "source": lit(SOURCE),
        "customer_no": lit(None).cast("string"),
        "open_date": utc_date("opened_at"),
        "close_date": utc_date("closed_at"),
        "pay_types": when(col("warranty"), "warranty").otherwise("consumer"),
        "model_year": to_int("model_year"),
        "mileage": col("mileage").cast("bigint"),
    }
    renames = {
        "import_id": "file_id",
        "details": "comments",
        "consumer_name": "first_name",
        "zip": "postal_code",
    }
    return with_version_metadata(
        orders.withColumns(column_exprs).withColumnsRenamed(renames)
    )


def repair_order_import_copy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    through_import_id: int | None = None,
) -> DataFrame:
    """Copy orders above the import ID high-water mark into the shared tables, each with a consumer and vehicle.

    Rows missing a source system or `opened_at` are marked 'invalid', and rows whose order number is already in use
    are marked 'duplicate'. Both are quarantined and update nothing. Missing links are created as in
    `dealer_onboarding`. The tables and the high-water mark are committed atomically. Returns every row processed
    so far with its outcome and stored values.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("repair_order_import_copy") as run:
        orders = run.beyond_mark(
            read_table(spark, source, SOURCE), "import_id", through_import_id
        )
        orders = orders.withColumn("partner", empty_to_null(lower("source")))
        orders = validate_rows(
            orders, invalid=F.expr("partner IS NULL OR opened_at IS NULL")
        )
        orders = with_sender_links(run, orders, read_links(spark, source))
        validated = run.stage(flag_duplicates(orders, run.read(REPAIR_ORDERS)))
        run.quarantine(validated)
        apply_versions(
            run, build_imported_versions(filter_accepted(validated)), _MERGE_POLICY
        )
        outcome_exprs = {
            "outcome": "nvl(reason, 'copied')",
            "existing_link_id": "if(reason IS NULL, existing_link_id, NULL)",
        }
        run.append(
            OUTCOMES,
            validated.withColumns(
                {name: F.expr(expr) for name, expr in outcome_exprs.items()}
            ),
        )
    return _with_stored_values(warehouse)


def _with_stored_values(warehouse: Warehouse) -> DataFrame:
    def read_imported_rows(table: Table, *columns: str) -> DataFrame:
        return (
            warehouse.read(table)
            .where(col("source") == SOURCE)
            .selectExpr("file_id AS import_id", *columns)
        )

    consumer_cols = [
        "first_name",
        "email",
        "cell_phone",
        "postal_code",
        "email_optin",
        "phone_optin",
    ]
    order_cols = ["opened_at", "closed_at", "total_amount", "pay_types", "comments"]
    key_exprs = [*ORDER_KEY, "if(ro_no IS NULL, file_id, NULL) AS only_for"]
    consumers = read_imported_rows(
        ORDER_CONSUMERS, *key_exprs, "consumer_id", *consumer_cols
    )
    vehicles = read_imported_rows(
        ORDER_VEHICLES,
        "vehicle_id",
        "vin",
        "make",
        "model_year",
        "int(mileage) AS mileage",
    )
    orders = warehouse.read(REPAIR_ORDERS).select(*REPAIR_ORDERS.key, *order_cols)
    stored = lookup_join(consumers, orders, REPAIR_ORDERS.key, null_safe=True).join(
        vehicles, "import_id"
    )
    output_cols = [
        "link_id",
        "consumer_id",
        "vehicle_id",
        "ro_no",
        *order_cols,
        *consumer_cols,
        "vin",
        "make",
        "model_year",
        "mileage",
    ]
    outcomes = (
        warehouse.read(OUTCOMES)
        .join(stored, "import_id", "left")
        .select(*OUTCOMES.schema.names, *output_cols)
    )
    return outcomes.withColumnsRenamed({"pay_types": "pay_type", "postal_code": "zip"})
