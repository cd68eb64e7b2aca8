"""Readers for the raw tables, stored in a source folder as `<name>.parquet`."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.operators.joins import anti_join
from forecourt.session import allow_duplicate_json_keys
from forecourt.sources.folders import read_folder_lines, read_landing_folder
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.row_files import ROW_READERS
from forecourt.sources.schemas import SCHEMAS, landing_table
from forecourt.storage.layouts import Table
from forecourt.storage.warehouse import Warehouse

DMS_LINKS = Table(
    "dms_links",
    "link_id bigint, dealer_id bigint, dealer_name string, partner string, dealer_code string, is_active boolean",
    key=["link_id"],
)


def table_path(source: str, name: str) -> str:
    return f"{source}/{name}.parquet"


def read_table(
    spark: SparkSession,
    source: str,
    name: str,
    landing_range: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Read a raw table, or parse its rows from the partner's delimited files if `folder` is given."""
    if folder:
        return ROW_READERS[name](read_folder_lines(spark, folder, landing_range))
    allow_duplicate_json_keys(spark)
    return landing_range.select(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))
    )


def read_links(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Read the source dealer links, plus any that onboarding has created in the warehouse at `target`."""
    source_df = read_table(spark, source, "dealer_links")
    onboarded_df = Warehouse(spark, target).stored(DMS_LINKS) if target else None
    if onboarded_df is None:
        return source_df
    additional_df = anti_join(onboarded_df, source_df, DMS_LINKS.key).withColumn(
        "domain", lit("dms")
    )
    return source_df.unionByName(additional_df, allowMissingColumns=True)


def read_feed(
    spark: SparkSession,
    source: str,
    feed: str,
    landing_range: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Read a feed's files with their full text from the landing table, or from `folder` if given."""
    if folder:
        return landing_range.select(read_landing_folder(spark, folder))
    return (
        read_table(spark, source, landing_table(feed), landing_range)
        .where(col("feed") == feed)
        .drop("feed")
    )


def read_feeds(
    spark: SparkSession,
    source: str,
    feeds: Collection[str],
    landing_range: LandingRange = ALL_TIME,
) -> DataFrame:
    """Read the files of multiple feeds. IDs are only unique per landing table, so the key is (`feed`, `file_id`)."""
    table_dfs = [
        read_table(spark, source, name, landing_range)
        for name in sorted(set(map(landing_table, feeds)))
    ]
    return reduce(DataFrame.union, table_dfs).where(col("feed").isin(*feeds))


def read_delimited_feed(
    spark: SparkSession,
    source: str,
    feed: str,
    landing_range: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Read a feed as input for `parse_delimited_rows`. Like `read_feed`, but reads `folder` line by line."""
    return (
        read_folder_lines(spark, folder, landing_range)
        if folder
        else read_feed(spark, source, feed, landing_range)
    )
