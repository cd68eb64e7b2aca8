"""What the scheduling vendor offers: operation codes and free slots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, array_join, col, datediff, size, when

from forecourt.functions import lists
from forecourt.functions.base import is_true
from forecourt.functions.times import parse_iso_local_timestamp
from forecourt.operators.dedupe import last_per_key
from forecourt.operators.joins import lookup_join
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.sources.documents import (
    LINEAGE_COLUMNS,
    RECORD_METADATA_COLUMNS,
    parse_json_documents,
    explode_records,
)
from forecourt.sources.landing import ALL_TIME, FILE_ORDER, LandingRange
from forecourt.sources.links import get_active_links
from forecourt.sources.tables import read_feed, read_links
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

MAX_SEARCH_DAYS = 6


def find_coverage_gaps(links: DataFrame, catalog_files: DataFrame) -> DataFrame:
    """Return booking links with mapped op codes missing from their latest vendor catalog, or no usable catalog."""
    latest_files = last_per_key(catalog_files, ["dealer_code"], FILE_ORDER)
    catalogs = parse_json_documents(
        latest_files, "struct<op_codes:array<string>>"
    ).selectExpr("dealer_code", "file_id", "document.op_codes AS offered")
    booking_links = get_active_links(links, "booking").withColumn(
        "mapped", lists.sorted_distinct("op_codes.op_code")
    )
    has_catalog = is_true(size("offered") > 0)
    missing_codes = array_except("mapped", "offered")
    return (
        lookup_join(booking_links.where(size("mapped") > 0), catalogs, ["dealer_code"])
        .where(~has_catalog | (size(missing_codes) > 0))
        .select(
            "link_id",
            "dealer_name",
            when(has_catalog, "gaps").otherwise("unchecked").alias("outcome"),
            "file_id",
            when(has_catalog, array_join(missing_codes, ", ")).alias("missing_codes"),
        )
    )


def get_slots_in_range(files: DataFrame) -> DataFrame:
    """Return the slots within each search's range, plus rejected rows with their `reason`.

    The vendor returns whole days in the dealer's local time, so UTC offsets are dropped, not applied.
    """
    searches = parse_json_documents(
        files,
        "struct<start:string, end:string, slots:array<struct<at:string, minutes:int>>>",
    )
    start, end = col("start"), col("end")
    validated = validate_rows(
        searches.withColumns(
            {
                "start": parse_iso_local_timestamp("document.start"),
                "end": parse_iso_local_timestamp("document.end"),
            }
        ),
        bad_time=start.isNull() | end.isNull(),
        empty_range=start >= end,
        range_too_long=datediff(end, start) > MAX_SEARCH_DAYS,
    )
    return (
        explode_records(validated, "document.slots", start=start, end=end)
        .where(
            parse_iso_local_timestamp("record.at").between(start, end)
            | col("reason").isNotNull()
        )
        .selectExpr(
            *RECORD_METADATA_COLUMNS,
            "left(record.at, 19) AS timeslot",
            "record.minutes AS duration_minutes"
        )
    )


def op_code_coverage_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Report mapped operation codes that the vendor's latest offer lacks; bookings for them would fail.

    Reads the feed `vendor_op_codes`. A link whose latest offer is missing, unreadable or empty is
    reported as 'unchecked', since an older offer would prove nothing.
    """
    return find_coverage_gaps(
        read_links(spark, source), read_feed(spark, source, "vendor_op_codes")
    )


def open_timeslots(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Return the available slots within the requested range of each new search.

    Reads the `vendor_slots` feed. A search is quarantined unless its range is parseable, starts before it
    ends, and ends at most six days after its start date. Slots are in the dealer's local time.
    """
    with Warehouse(spark, target).run("open_timeslots") as run:
        slots = materialize(
            get_slots_in_range(
                run.unseen(read_feed(spark, source, "vendor_slots", landed), "file_id")
            )
        )
        run.quarantine(slots.select(*LINEAGE_COLUMNS, "reason"))
    return filter_accepted(slots).select(
        "file_id", "position", "dealer_code", "timeslot", "duration_minutes"
    )
