"""Readers for plain or compressed files delivered to a folder."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)

from forecourt.functions.base import ColumnOrName, alias_columns
from forecourt.functions.text import first_non_empty
from forecourt.operators.joins import lookup_join
from forecourt.session import allow_duplicate_json_keys
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.storage.scratch import materialize

_LANDING_PATH_PATTERN = r"/([^/]+/[^/]+/([^/]+)/[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}/.+)\z"
_DEALER_FOLDER_PATTERN = r"/(([^/]+)/[^/]+)\z"


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under a folder in the landing table's format, so the same parsers apply.

    The dealer code is parsed from paths ending in `partner/feed/dealer/yyyy/m/d/name`, falling back to
    the parent folder's name. `landed_at` is the file's modification time. Files whose names start
    with '_' or '.' are still being written and are skipped.
    """
    allow_duplicate_json_keys(spark)
    return _with_lineage(
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True), body="value"
    )


def read_folder_lines(
    spark: SparkSession, folder: str, landing_range: LandingRange = ALL_TIME
) -> DataFrame:
    """Read a folder like `read_landing_folder`, but with one row per `line` to support files of any size.

    `line_no` is 0 for a file's first non-empty line. Spark reads large files in splits, so lines are
    numbered within each split and offset by the line counts of preceding splits. This avoids sorting the text.
    """
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    lines_df = _with_lineage(
        text_df,
        line=regexp_replace("value", r"\r\z", ""),
        split="_metadata.file_block_start",
    )
    indexed_df = materialize(
        landing_range.select(lines_df).withColumn(
            "place", monotonically_increasing_id()
        )
    )

    split_stats_df = indexed_df.groupBy("file_id", "split").agg(
        count("*").alias("lines"),
        F.min("place").alias("first_place"),
        F.min(when(col("line") != "", col("place"))).alias("first_filled"),
    )
    file_window = Window.partitionBy("file_id")
    split_offset = (
        F.sum("lines").over(file_window.orderBy("split"))
        - col("lines")
        - col("first_place")
    )
    header_line_no = F.min(col("first_filled") + col("shift")).over(file_window)
    offsets_df = split_stats_df.withColumn("shift", split_offset).select(
        "file_id", "split", (col("shift") - header_line_no).alias("shift")
    )
    return (
        lookup_join(indexed_df, materialize(offsets_df), ["file_id", "split"], "inner")
        .withColumn("line_no", expr("int(place + shift)"))
        .where("line_no >= 0")
        .drop("split", "place", "shift")
    )


def _with_lineage(text_df: DataFrame, **content_cols: ColumnOrName) -> DataFrame:
    file_uri = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    normalized_path = regexp_replace(
        url_decode(replace(file_uri, lit("+"), lit("%2B"))), r"\.gz\z", ""
    )
    path, dealer_code = (
        first_non_empty(
            *[
                regexp_extract(normalized_path, pattern, group)
                for pattern in (_LANDING_PATH_PATTERN, _DEALER_FOLDER_PATTERN)
            ]
        )
        for group in (1, 2)
    )
    return text_df.select(
        xxhash64(file_uri, modified_at).alias("file_id"),
        modified_at.alias("landed_at"),
        dealer_code.alias("dealer_code"),
        path.alias("path"),
        *alias_columns(content_cols),
    )
