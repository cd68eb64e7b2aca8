"""Reconcile delivered data against expected schemas and loaded tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    get,
    lit,
    size,
    sort_array,
    upper,
    when,
)

from forecourt.functions import lists
from forecourt.functions.delimited import COMMA
from forecourt.functions.text import is_non_empty, empty_to_null, strip_leading_zeros
from forecourt.functions.times import utc_date
from forecourt.operators.joins import flag_matches, lookup_join
from forecourt.operators.rules import filter_accepted
from forecourt.plans.dms.deals import sold_vehicle
from forecourt.plans.dms.history_exports import ORDER_HEADERS
from forecourt.plans.dms.repair_orders import get_current_orders
from forecourt.plans.dms.sales import read_current_sales
from forecourt.plans.dms.xml_feeds import format_xml_sales
from forecourt.sources.documents import (
    explode_records,
    split_lines,
    parse_xml_documents,
)
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.tables import read_feed, read_links, read_table

_ORDER_NUMBERS_SCHEMA = (
    "RepairOrder array<struct<RoRecord:struct<Rogen:struct<_RoNo:string>>>>"
)


def reconcile_delivered_keys(
    delivered: DataFrame, loaded: DataFrame, key: Column
) -> DataFrame:
    """Return the distinct keys per source, dealer and landing date, flagged as `found` if loaded for that dealer."""
    delivered_keys = delivered.select(
        "source",
        "dealer_code",
        utc_date("landed_at").alias("landed_date"),
        key.alias("key"),
    )
    loaded_keys = loaded.select("dealer_code", key.alias("key"))
    return flag_matches(
        delivered_keys.dropna().distinct(), loaded_keys, ["dealer_code", "key"], "found"
    )


def summarize_missing_records(
    delivered: DataFrame, loaded: DataFrame, key: Column
) -> DataFrame:
    """Count the `delivered` keys per source, dealer and landing date, and list those not `loaded` for that dealer."""
    return (
        reconcile_delivered_keys(delivered, loaded, key)
        .groupBy("source", "dealer_code", "landed_date")
        .agg(
            count("*").alias("delivered"),
            expr("count_if(NOT found) AS missing"),
            lists.collect_sorted_set(expr("if(found, NULL, key)")).alias(
                "missing_keys"
            ),
        )
    )


def check_columns(files: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Validate each non-empty CSV file against the expected columns, and count its valid and malformed lines."""
    is_data_line = expr("line_no > 0 AND reason IS NULL")
    populated_columns = F.filter("header", lambda _, index: get("fields", index) != "")
    file_stats = (
        split_lines(files.where(is_non_empty("body")), COMMA)
        .groupBy("file_id", "header")
        .agg(
            count_if(is_data_line).cast("int").alias("data_lines"),
            count("reason").cast("int").alias("bad_lines"),
            flatten(collect_set(when(is_data_line, populated_columns))).alias("used"),
        )
    )
    known_columns = lit([name.lower() for name in expected_columns])
    unknown_columns = sort_array(array_except("header", known_columns))
    return file_stats.select(
        "file_id",
        (size(unknown_columns) == 0).alias("passed"),
        "data_lines",
        "bad_lines",
        unknown_columns.alias("unknown_columns"),
        sort_array(array_except(known_columns, "header")).alias("missing_columns"),
        sort_array(array_except("header", "used")).alias("empty_columns"),
    )


def source_table_reconciliation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Find the repair orders that are in delivered files but not in the table, ignoring zero padding.

    Compares `ro_lines` and the `ro_xml` feed with the table written by `repair_order_load`. Returns the
    delivered order count and the missing orders per source, dealer and landing date.
    """
    lines = read_table(spark, source, "ro_lines", landed)
    documents = parse_xml_documents(
        read_feed(spark, source, "ro_xml", landed), _ORDER_NUMBERS_SCHEMA
    )
    xml_orders = filter_accepted(
        explode_records(documents, "document.RepairOrder.RoRecord.Rogen._RoNo")
    )
    delivered = lines.selectExpr(
        "'ro_lines' AS source", "dealer_code", "landed_at", "ro_no"
    ).union(xml_orders.selectExpr("'ro_xml'", "dealer_code", "landed_at", "record"))
    dealer_codes = read_links(spark, source, target).select("link_id", "dealer_code")
    loaded = lookup_join(
        get_current_orders(spark, source, target), dealer_codes, ["link_id"], "inner"
    )
    return summarize_missing_records(
        delivered, loaded, strip_leading_zeros("ro_no")
    ).withColumnsRenamed(
        {
            "delivered": "source_orders",
            "missing": "missing_orders",
            "missing_keys": "missing_numbers",
        }
    )


def vehicle_sale_reconciliation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Find the sold vehicles that are in delivered files but not in the sales table, ignoring VIN case.

    Compares `deal_records` and the `sale_xml` feed with the table written by `vehicle_sale_load`. Returns one
    row per source, dealer, landing date and missing VIN, so it scales even if a dealer's entire history is missing.
    """
    deals = read_table(spark, source, "deal_records", landed).withColumn(
        "vin", sold_vehicle()["vin"]
    )
    xml_sales = filter_accepted(
        format_xml_sales(read_feed(spark, source, "sale_xml", landed))
    )
    delivered = deals.selectExpr(
        "'deal_records' AS source", "dealer_code", "landed_at", "vin"
    ).union(xml_sales.selectExpr("'sale_xml'", "dealer_code", "landed_at", "vin"))
    dealer_codes = read_links(spark, source, target).select("link_id", "dealer_code")
    loaded = lookup_join(
        read_current_sales(spark, source, target), dealer_codes, ["link_id"], "inner"
    )
    vins = reconcile_delivered_keys(delivered, loaded, upper(empty_to_null("vin")))
    return vins.where("NOT found").selectExpr(
        "source", "dealer_code", "landed_date", "key AS vin"
    )


def feed_schema_check(
    spark: SparkSession,
    source: str,
    landed: LandingRange = ALL_TIME,
    feed: str = "ro_history",
    catalog: Sequence[str] = tuple(ORDER_HEADERS.values()),
) -> DataFrame:
    """Check each CSV file against `catalog`: unknown columns fail the check; missing and empty ones are listed.

    This detects schema drift in a partner's export before values go missing. Headers are trimmed and
    compared case-insensitively. Returns one row per non-empty file in `feed`.
    """
    return check_columns(read_feed(spark, source, feed, landed), catalog)
