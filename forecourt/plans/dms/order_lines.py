"""Ingest repair orders that arrive with one line per operation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)

from forecourt.functions.base import alias_columns, make_struct
from forecourt.functions.numbers import to_int, to_long, to_number
from forecourt.functions.text import empty, extract_labelled_digits
from forecourt.functions.times import to_date, utc_date
from forecourt.operators.rules import validate_rows
from forecourt.plans.dms.catalog import NEW_VEHICLE_MILES, REPAIR_ORDER_ZONE
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.tables import read_table


def aggregate_order_lines(lines: DataFrame, raw_record: Column) -> DataFrame:
    """Aggregate lines into one row per order, with the first line's header values and every line's operation.

    Each rejected line forms its own group, so the input is scanned only once. `collect_set` deduplicates
    redelivered lines without an extra shuffle.
    """
    is_rejected = col("reason").isNotNull()
    lines = lines.withColumns(
        {
            "raw": when(is_rejected, raw_record),
            "_apart": when(is_rejected, col("line_no")),
        }
    )
    group_key = ["file_id", "dealer_code", "ro_no", "_apart"]
    header_cols = [
        name for name in lines.columns if name not in (*group_key, "op_code", "op_desc")
    ]
    operations = collect_set(
        make_struct(line_no="line_no", operation=struct("op_code", "op_desc"))
    )
    return (
        lines.groupBy(*group_key)
        .agg(
            min_by(struct(*header_cols), "line_no").alias("header"),
            sort_array(operations).alias("operations"),
        )
        .select(*group_key, "header.*", col("operations.operation").alias("op_codes"))
        .withColumnRenamed("line_no", "position")
    )


def format_order_lines(lines: DataFrame, current_year: int | None = None) -> DataFrame:
    """Convert operation lines into repair orders, with one row per file, dealer and order number."""
    orders = aggregate_order_lines(
        validate_rows(lines, no_order_number=empty("ro_no")),
        to_json(struct(*lines.columns)),
    )
    year = to_int("model_year")
    mileage = to_int("mileage")
    is_used = (mileage > NEW_VEHICLE_MILES) & (
        year < (current_year or F.year(utc_date("landed_at")))
    )
    column_exprs = {
        "open_date": to_date("open_date"),
        "close_date": to_date("close_date"),
        "advisor_name": "advisor",
        "total_amount": to_number("ro_total"),
        "concerns": "comments",
        "postal_code": to_long("zip").cast("string"),
        "cell_phone": extract_labelled_digits("phones", "Cell:"),
        "home_phone": extract_labelled_digits("phones", "Home:"),
        "model_year": year,
        "mileage": mileage.cast("bigint"),
        "new_or_used": when(
            (year != 0) & (mileage != 0), when(is_used, "U").otherwise("N")
        ),
    }
    return orders.select(
        "file_id",
        "position",
        "landed_at",
        "dealer_code",
        "reason",
        "raw",
        "ro_no",
        "customer_no",
        "first_name",
        "last_name",
        "email",
        "vin",
        "make",
        "model",
        "op_codes",
        *alias_columns(column_exprs),
    )


def repair_order_lines_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
    current_year: int | None = None,
) -> DataFrame:
    """Aggregate each file's operation lines into repair orders per dealer, and ingest them into the unified zone.

    Reads `ro_lines`. Customer and vehicle fields come from the order's first line. The feed has no new/used
    flag, so a vehicle is classified as used if its mileage exceeds `NEW_VEHICLE_MILES` and its model year is
    before `current_year`, which defaults to the year the order landed. Returns the newly ingested orders.
    """
    lines = read_table(spark, source, "ro_lines", landed, folder)
    orders = REPAIR_ORDER_ZONE.ingest(
        "ro_lines", lines, lambda df: format_order_lines(df, current_year), target
    )
    return orders.withColumn("mileage", col("mileage").cast("int")).select(
        "file_id",
        "dealer_code",
        "ro_no",
        "open_date",
        "close_date",
        "total_amount",
        "customer_no",
        "vin",
        "postal_code",
        "cell_phone",
        "home_phone",
        "model_year",
        "mileage",
        "new_or_used",
        "op_codes",
    )
