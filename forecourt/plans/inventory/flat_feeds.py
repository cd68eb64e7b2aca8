"""Ingest provider stock feeds that use the same flat CSV layout as the exports."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, split, substring_index, transform

from forecourt.functions import lists
from forecourt.functions.base import recode
from forecourt.functions.delimited import COMMA
from forecourt.functions.paths import path_epoch
from forecourt.functions.text import first_non_empty, empty_to_null, strip
from forecourt.plans.inventory.catalog import (
    CERTIFIED_FLAG,
    FLAT_LAYOUT,
    INVENTORY_ZONE,
)
from forecourt.sources.documents import parse_delimited_rows, to_line_records
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.tables import read_delimited_feed


class ConditionMapping(NamedTuple):
    """Mapping from a provider's `IsNew` values to condition codes, with a default for unmapped values."""

    codes: dict[str, str]
    default: str


# Some providers populate `IsNew` with N/U (new/used), and others with Y/N (yes/no).
CONDITION_MAPPINGS = {
    "new_used": ConditionMapping({"U": "U"}, "N"),
    "yes_no": ConditionMapping({"Y": "N"}, "U"),
}


def format_flat_stock(files: DataFrame, style: str = "new_used") -> DataFrame:
    """Parse one record per line, taking the dealer from the line and the timestamp from the file name if present."""
    condition_mapping = CONDITION_MAPPINGS[style]
    headers = {column: header.lower() for header, column in FLAT_LAYOUT.items()}
    headers["named_dealer"] = headers.pop("dealer_code")
    derived_columns = {
        "new_or_used": coalesce(
            recode("new_or_used", condition_mapping.codes),
            lit(condition_mapping.default),
        ),
        "certified": col("certified").eqNullSafe(CERTIFIED_FLAG),
        "photo_url": empty_to_null(substring_index("photo_url", "|", 1)),
        "options": _parse_options("options"),
        "priority_options": _parse_options("priority_options"),
        "received_at": coalesce(path_epoch("csv"), "landed_at"),
        "on_lot": lit(True),
    }
    typed_columns = INVENTORY_ZONE.typed(
        [name for name in headers if name not in (*derived_columns, "named_dealer")]
    )
    rows = parse_delimited_rows(files, COMMA, headers).withColumn(
        "dealer_code", first_non_empty("named_dealer", "dealer_code")
    )
    return to_line_records(rows, typed_columns | derived_columns)


def inventory_flat_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
    style: str = "new_used",
) -> DataFrame:
    """Ingest stock files in the flat 38-column layout into the unified zone, with typed values and option arrays.

    Reads the `stock_flat` feed; columns may be missing or in any order. `style` is 'new_used' or 'yes_no',
    depending on how the provider encodes `IsNew`. Invalid lines are quarantined. Returns the new records.
    """
    files = read_delimited_feed(spark, source, "stock_flat", landed, folder)
    return INVENTORY_ZONE.ingest(
        "stock_flat",
        files,
        lambda new_files: format_flat_stock(new_files, style),
        target,
    ).drop("raw")


def _parse_options(column: str) -> Column:
    options = lists.null_to_empty_array(split(empty_to_null(column), r"\|"))
    return transform(options, strip)
