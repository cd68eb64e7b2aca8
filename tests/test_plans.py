"""Test the physical plan properties that jobs rely on to scale."""

import contextlib
import io
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, xxhash64

from forecourt import jobs
from forecourt.operators.admission import assign_independent_scopes
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import lookup_join
from forecourt.operators.rules import filter_accepted
from forecourt.plans.crm.lead_formats import format_polled_leads
from forecourt.plans.dms.xml_feeds import format_xml_orders
from forecourt.sources.landing import LandingRange
from forecourt.sources.tables import read_feed
from forecourt.storage.layouts import FolderOutput
from forecourt.storage.scratch import materialize
from tests.examples import bind_example_args
from tests.support import feed


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def test_lookup_join_uses_skew_join_between_aggregations(spark, settings):
    df = spark.range(0, 300_000, 1, 8).select(
        F.expr("if(id % 3 = 0, 0, id) AS key"), xxhash64("id").alias("value")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(skew_join_conf):
        max_df = df.groupBy("key").agg(F.max("value").alias("top"))
        result = (
            lookup_join(df, max_df, ["key"])
            .groupBy("key")
            .agg(F.expr("count_if(value = top) AS n"))
            .where("n <> 1")
        )
        assert result.collect() == []
        assert "skew=true" in get_query_plan(result)


@pytest.mark.parametrize("order", [(), ("id",)])
def test_skewed_output_partition_is_written_by_multiple_tasks(spark, tmp_path, order):
    key = F.expr("if(id % 2 = 0, 'hot', string(id % 7)) AS key")
    df = materialize(
        spark.range(400_000).select(
            "id", key, sha1(col("id").cast("string")).alias("a|text")
        )
    )
    FolderOutput("export", by=["key"], order=order).write(df, str(tmp_path / "export"))
    ids_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in sorted(tmp_path.glob("export/key=hot/part-*"))
    ]
    ids = [value for file_ids in ids_per_file for value in file_ids]
    assert (ids if order else sorted(ids)) == list(range(0, 400_000, 2))
    assert max(map(len, ids_per_file)) < 100_000


def make_screened_orders(
    spark, dealer_code_expr: str, reject_condition: str = "id % 1000 = 1"
):
    """Generate 200,000 synthetic records for a single source and day."""
    columns = [
        "'ro_json' AS source",
        "id AS file_id",
        "timestamp'2025-03-01 12:00:00Z' AS landed_at",
        f"{dealer_code_expr} AS dealer_code",
        "sha1(string(id)) AS ro_no",
        f"if({reject_condition}, 'unknown_dealer', NULL) AS reason",
    ]
    return materialize(spark.range(200_000).selectExpr(*columns))


def test_unrelated_requests_for_one_dealer_get_independent_scopes(spark):
    token = "string(id DIV 2)"
    columns = [
        "'dealer' AS scope",
        "id",
        f"array({token}) AS claims",
        f"array(struct({token} AS token)) AS probes",
    ]
    assert (
        assign_independent_scopes(spark.range(200).selectExpr(*columns))
        .select("scope")
        .distinct()
        .count()
        == 100
    )


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 3)
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(first_per_key(df, ["key"], ["id"])),
    )


def test_feed_and_landing_range_filters_are_pushed_down(spark, sample):
    files_df = read_feed(
        spark, sample, "ro_xml", LandingRange("2025-03-01", "2025-03-02")
    )
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", get_query_plan(format_xml_orders(files_df))
    )
    assert all(
        expr in pushed_filters
        for expr in (
            "EqualTo(feed,ro_xml)",
            "GreaterThanOrEqual(landed_at",
            "LessThan(landed_at",
        )
    )


@pytest.mark.parametrize(
    ("feed", "formatter", "parser"),
    [
        ("ro_xml", format_xml_orders, "from_xml("),
        ("lead_json", format_polled_leads, "parseJson("),
    ],
)
def test_documents_are_parsed_only_once(spark, sample, feed, formatter, parser):
    assert (
        get_query_plan(
            filter_accepted(formatter(read_feed(spark, sample, feed)))
        ).count(parser)
        == 1
    )


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("missing_files_report", "body"),
        ("inventory_file_pickup", "body"),
        ("missing_data_report", "ro_no"),
        ("appointment_conversion", "comments"),
        ("repair_order_lineage", "comments"),
        ("deal_payment_schedule", "amount_financed"),
    ],
)
def test_reports_prune_unused_columns(spark, sample, job, unread):
    plan = get_query_plan(bind_example_args(job)(spark, sample))
    assert all(unread not in schema for schema in re.findall(r"ReadSchema: (.*)", plan))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
