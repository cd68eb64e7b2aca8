"""Select the files to fetch from a provider's drop folder, which holds stock files for all dealers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    lower,
    max_by,
    split_part,
    struct,
    when,
)

from forecourt.functions.base import recode
from forecourt.functions.paths import path_name
from forecourt.functions.times import get_covering_run_times
from forecourt.operators.joins import semi_join
from forecourt.operators.rules import first_matching_rule
from forecourt.sources.landing import ALL_TIME, FILE_ORDER, LandingRange
from forecourt.sources.links import get_active_links
from forecourt.sources.tables import read_feed, read_links

# The substring that follows the dealer code in the file name, by file kind.
FILE_NAME_MARKERS = {"stock": "_inventory_", "link": "_vdp"}
PICKUP_PERIOD = timedelta(hours=1)
PICKUP_LOOKBACK = timedelta(minutes=65)


def get_latest_files(listing: DataFrame, links: DataFrame) -> DataFrame:
    """Return the latest stock and link file per run and active dealer; each file falls in one or two run windows."""
    file_name = col("name")
    files = (
        listing.withColumn("name", lower(path_name()))
        .withColumn(
            "kind",
            first_matching_rule(
                **{
                    kind: file_name.contains(marker)
                    for kind, marker in FILE_NAME_MARKERS.items()
                }
            ),
        )
        .where(file_name.endswith(".csv") & col("kind").isNotNull())
        .withColumn(
            "dealer_code",
            split_part(file_name, recode("kind", FILE_NAME_MARKERS), lit(1)),
        )
    )
    latest_file_aggs = [
        max_by("file_id", when(col("kind") == kind, struct(*FILE_ORDER))).alias(
            f"{kind}_file_id"
        )
        for kind in FILE_NAME_MARKERS
    ]
    return (
        semi_join(files, get_active_links(links, "inventory"), ["dealer_code"])
        .withColumn(
            "run_at",
            explode(
                get_covering_run_times("landed_at", PICKUP_PERIOD, PICKUP_LOOKBACK)
            ),
        )
        .groupBy("run_at", "dealer_code")
        .agg(*latest_file_aggs, count("*").alias("files_seen"))
    )


def inventory_file_pickup(
    spark: SparkSession, source: str, landed: LandingRange = ALL_TIME
) -> DataFrame:
    """Return each active dealer's latest stock file and latest link file for every hourly run.

    Each run uses a 65-minute lookback on the `drop_listing` feed, so no file is missed between runs.
    Older files are superseded and do not need to be fetched.
    """
    return get_latest_files(
        read_feed(spark, source, "drop_listing", landed), read_links(spark, source)
    )
