"""Monitoring reports for missing and stale data.

Feeds are first aggregated to one row per sender and day, so the size of the calendars they are
joined to depends only on the number of dealers and days.
"""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    explode,
    expr,
    lit,
    map_keys,
    sequence,
)

from forecourt.functions import lists
from forecourt.functions.paths import path_date, path_partner
from forecourt.functions.times import utc_date
from forecourt.operators.joins import flag_matches, anti_join, lookup_join
from forecourt.operators.rules import first_matching_rule
from forecourt.sources.landing import LandingRange, to_aware_datetime
from forecourt.sources.links import (
    get_active_links,
    filter_links_by_domain,
    subscriptions,
)
from forecourt.sources.tables import read_feed, read_links, read_table

# Data expected daily from each domain's links: data type -> (raw table, optional `kind` filter).
DAILY_DATA = {
    "dms": {"repair_order": ("ro_lines", None), "vehicle_sale": ("deal_records", None)},
    "crm": {
        "new_lead": ("lead_records", None),
        "lead_update": ("lead_changes", "lead"),
        "activity": ("lead_changes", "activity"),
    },
}
# Files expected daily from each DMS partner: file type -> feed name prefix.
DAILY_FILES = {"repair_order": "ro_", "vehicle_sale": "sale_"}


def missing_data_report(
    spark: SparkSession, source: str, *, first_day: date, last_day: date
) -> DataFrame:
    """Report active dealers with no landed data, grouped by day, data type and partner.

    `DAILY_DATA` defines the data expected for each domain. Any row counts as received, even if it was
    rejected.
    """
    landing_range = LandingRange(str(first_day), str(last_day + timedelta(days=1)))
    links_df = read_links(spark, source)
    expected_dfs = []
    received_dfs = []
    for domain, data_types in DAILY_DATA.items():
        expected_dfs.append(
            get_active_links(links_df, domain).withColumn(
                "data_type", explode(lit(list(data_types)))
            )
        )
        for data_type, (table, kind) in data_types.items():
            df = read_table(spark, source, table, landing_range)
            df = df.where(col("kind") == kind) if kind else df
            received_dfs.append(
                df.select("dealer_code", "landed_at", lit(data_type).alias("data_type"))
            )

    calendar_df = reduce(DataFrame.union, expected_dfs).withColumn(
        "report_date", _explode_date_range(first_day, last_day)
    )
    received_df = reduce(DataFrame.union, received_dfs).withColumn(
        "report_date", utc_date("landed_at")
    )
    return (
        flag_matches(
            calendar_df,
            received_df,
            ["dealer_code", "data_type", "report_date"],
            "heard",
        )
        .groupBy("report_date", "data_type", "partner")
        .agg(
            expr("count_if(NOT heard) AS silent_links"),
            count("*").alias("active_links"),
            lists.collect_sorted_set(expr("if(heard, NULL, dealer_id)")).alias(
                "dealer_ids"
            ),
        )
        .where("silent_links > 0")
    )


def missing_files_report(
    spark: SparkSession, source: str, *, first_day: date, last_day: date
) -> DataFrame:
    """Report the days on which a DMS partner sent no repair order files, or no sales files, for any dealer.

    File dates are parsed from the path. Each row includes the most recent earlier file date, which shows
    how long an outage has lasted.
    """
    file_type = first_matching_rule(
        **{name: col("feed").startswith(prefix) for name, prefix in DAILY_FILES.items()}
    )
    files_df = read_table(spark, source, "landed_files").withColumns(
        {"partner": path_partner(), "file_type": file_type}
    )
    partners_df = (
        filter_links_by_domain(read_links(spark, source), "dms")
        .select("partner")
        .distinct()
    )
    expected_df = partners_df.withColumn("file_type", explode(lit(list(DAILY_FILES))))
    return (
        _with_file_dates(expected_df, files_df, ["partner", "file_type"])
        .withColumn("report_date", _explode_date_range(first_day, last_day))
        .where(~array_contains("file_dates", col("report_date")))
        .select(
            "partner", "file_type", "report_date", _last_file_date_before("report_date")
        )
    )


def missing_weekly_summary(
    spark: SparkSession, source: str, *, first_check: date, last_check: date
) -> DataFrame:
    """Report dealers with no score summary in the seven days before each weekly check date.

    File dates are parsed from the path. Each row includes the date of the dealer's previous summary,
    if any.
    """
    dealers_df = get_active_links(read_links(spark, source), "cdp").select(
        "link_id", "dealer_code"
    )
    return (
        _with_file_dates(
            dealers_df, read_feed(spark, source, "score_summary"), ["dealer_code"]
        )
        .withColumn("check_date", _explode_date_range(first_check, last_check, every=7))
        .select(
            "check_date", "link_id", "dealer_code", _last_file_date_before("check_date")
        )
        .where("last_file_date IS NULL OR datediff(check_date, last_file_date) > 7")
    )


def unanswered_pii_files(
    spark: SparkSession, source: str, *, check_date: date, days_to_answer: int = 2
) -> DataFrame:
    """Report files sent to the matching partner that have no result for the same dealer and date.

    Compares the `pii_listing` and `match_result` feeds by path date. Only files sent at least
    `days_to_answer` days before `check_date` are checked.
    """
    sent_df, results_df = (
        read_feed(spark, source, feed).select(
            "file_id", "dealer_code", path_date().alias("sent_date"), "path"
        )
        for feed in ("pii_listing", "match_result")
    )
    due_df = sent_df.where(
        col("sent_date") <= check_date - timedelta(days=days_to_answer)
    )
    return anti_join(due_df, results_df, ["dealer_code", "sent_date"])


def stale_exports_report(
    spark: SparkSession, source: str, *, now: datetime | str, max_age_hours: int = 24
) -> DataFrame:
    """Report product subscriptions whose inventory export is missing or stale.

    Reads the `export_listing` feed as of `now`. A product with a stale export would keep advertising
    vehicles that have been sold.
    """
    join_keys = ["dealer_code", "product"]
    expected_df = get_active_links(read_links(spark, source), "inventory").withColumn(
        "product", explode(map_keys(subscriptions()))
    )
    files_df = read_feed(spark, source, "export_listing").where(
        col("landed_at") <= to_aware_datetime(now)
    )
    last_seen_df = (
        files_df.withColumn("product", path_partner())
        .groupBy(*join_keys)
        .agg(F.max("landed_at").alias("last_seen_at"))
    )
    last_seen = col("last_seen_at")
    problem = first_matching_rule(
        missing=last_seen.isNull(),
        stale=last_seen < to_aware_datetime(now) - timedelta(hours=max_age_hours),
    )
    status_df = lookup_join(expected_df, last_seen_df, join_keys).select(
        "link_id", "product", "dealer_name", problem.alias("problem"), last_seen
    )
    return status_df.where("problem IS NOT NULL")


def _explode_date_range(start_date: date, end_date: date, every: int = 1) -> Column:
    return explode(
        sequence(lit(start_date), lit(end_date), expr(f"INTERVAL {every} DAYS"))
    )


def _with_file_dates(
    senders_df: DataFrame, files_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    distinct_dates_df = files_df.select(*join_keys, path_date().alias("day")).distinct()
    file_dates_df = distinct_dates_df.groupBy(*join_keys).agg(
        lists.collect_sorted_set("day").alias("file_dates")
    )
    return lookup_join(senders_df, file_dates_df, join_keys).withColumn(
        "file_dates", lists.null_to_empty_array("file_dates")
    )


def _last_file_date_before(date_col: str) -> Column:
    return lists.find_last(
        "file_dates", lambda file_date: file_date < col(date_col)
    ).alias("last_file_date")
