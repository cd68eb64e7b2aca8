"""Compare the generic operators with brute-force implementations on skewed data with one hot key."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, array_compact, col, lit, spark_partition_id

from forecourt.operators.admission import find_rejections
from forecourt.operators.components import connected_components
from forecourt.operators.filters import UnknownFilter, apply_filters
from forecourt.operators.ids import generate_id, with_ids
from forecourt.operators.joins import intersect_groups, lookup_join
from forecourt.operators.mapping import apply_mapping
from forecourt.operators.merge import (
    MergePolicy,
    merge_versions,
    merge_versions_into,
    merge,
)
from forecourt.operators.ordered import (
    running_max,
    running_last_non_null,
    with_row_numbers,
    aggregate_preceding_rows,
    total,
)
from forecourt.operators.paging import get_page, paginate
from forecourt.operators.throttle import throttle
from tests.models.basics import group_by, latest_known, sum_non_null
from tests.support import assert_same_rows, parse_utc, create_df, collect_rows

SKEWED_SCHEMA = "key string, place bigint, value bigint"
FILTER_SCHEMA = (
    "n int, name string, link struct<name:string, odd:int>, dealer struct<name:string>"
)


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def skewed(dice):
    """Return ordered (key, place, value) rows, about half with the same key and some with a null key."""
    keys = ["hot"] * 10 + [None] * 3 + list("abcdefg")
    return [
        (dice.choice(keys), position, dice.choice([None, None, dice.randrange(1000)]))
        for position in range(600)
    ]


@pytest.mark.parametrize("rows_per_task", ["5", "100", "1000000"])
def test_running_aggregates_are_independent_of_partitioning(
    spark, settings, skewed, rows_per_task
):
    expected = []
    for rows in group_by(skewed, lambda row: row[0]).values():
        for index, row in enumerate(rows):
            preceding = [value for _, _, value in rows[:index] if value is not None]
            running_values = (
                latest_known(preceding),
                max(preceding, default=None),
                sum_non_null(preceding),
            )
            expected.append((*row, *running_values, index + 1, len(rows)))
    with settings({"spark.forecourt.rowsPerTask": rows_per_task}):
        aggs = {
            "last": running_last_non_null("value"),
            "top": running_max("value"),
            "sum": total("value"),
        }
        aggregated_df = aggregate_preceding_rows(
            create_df(spark, skewed, SKEWED_SCHEMA), ["key"], ["place"], **aggs
        )
        assert_same_rows(with_row_numbers(aggregated_df, ["key"], ["place"]), expected)


def test_row_numbering_distributes_hot_key_across_tasks(spark, settings):
    df = spark.range(200_000).withColumn("key", lit("hot"))
    with settings(
        {
            "spark.forecourt.rowsPerTask": "2000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        numbered_df = with_row_numbers(df, ["key"], ["id"]).where("row_no = id + 1")
        partition_sizes = [
            count
            for _, count in collect_rows(
                numbered_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 70_000


def test_pagination(spark, settings):
    df = spark.range(25)
    paged_df = paginate(df, [], ["id"], 10).select(
        "id", "page", "total_records", "total_pages", "has_next_page"
    )
    assert_same_rows(paged_df, [(n, n // 10 + 1, 25, 3, n < 20) for n in range(25)])
    for rows_per_task in ("5", "1000"):
        with settings({"spark.forecourt.rowsPerTask": rows_per_task}):
            assert_same_rows(
                get_page(df, ["id"], 2, 10), [(n, n - 9, True) for n in range(10, 20)]
            )
            assert_same_rows(
                get_page(df, ["id"], 5, 5), [(n, n - 19, False) for n in range(20, 25)]
            )
    assert (
        get_page(spark.range(1500), ["id"], 1, 5000).where("NOT has_next_page").count()
        == 1500
    )
    with pytest.raises(ValueError):
        get_page(df, ["id"], 0, 10)


def test_incremental_merge_matches_full_merge(spark, skewed):
    columns = ["latest", "latest_known", "first", "first_known", "greatest", "total"]
    policy = MergePolicy(**{name: [name] for name in columns}, united=["united"])
    versions = create_df(spark, skewed, SKEWED_SCHEMA).withColumns(
        dict.fromkeys(columns, col("value"))
    )
    versions = versions.withColumn("united", array_compact(array(col("value") % 5)))
    old_df, new_df = (
        merge_versions(versions.where(predicate), ["key"], ["place"], policy)
        for predicate in ("place < 300", "place >= 300")
    )

    expected = []
    for key, rows in group_by(skewed, lambda row: row[0]).items():
        non_null = [value for *_, value in rows if value is not None]
        union = sorted({value % 5 for value in non_null})
        expected.append(
            (
                key,
                rows[-1][2],
                non_null[-1],
                rows[0][2],
                non_null[0],
                max(non_null),
                sum(non_null),
                union,
            )
        )
    assert_same_rows(
        merge(old_df, new_df, ["key"], policy).select("key", *columns, "united"),
        expected,
    )

    merged = None
    for remainder in (2, 0, 1):
        merged = merge_versions_into(
            merged,
            versions.where(col("place") % 3 == remainder),
            ["key"],
            ["place"],
            policy,
        )
    assert_same_rows(merged.select("key", *columns, "united"), expected)


def test_lookup_join_matches_null_keys_only_when_null_safe(spark):
    df = create_df(spark, [("a", None), ("a", 1)], "x string, y int")
    lookup = [("a", None, "hit"), ("a", 1, "one")]
    lookup = create_df(spark, lookup, "x string, y int, value string")
    assert_same_rows(
        lookup_join(df, lookup, ["x", "y"]), [("a", None, None), ("a", 1, "one")]
    )
    assert_same_rows(
        lookup_join(df, lookup, ["x", "y"], null_safe=True),
        [("a", None, "hit"), ("a", 1, "one")],
    )


def test_lookup_join_matches_keys_of_different_integer_types(spark):
    df = create_df(spark, [(1,)], "k int")
    lookup = create_df(spark, [(1, "one")], "k bigint, value string")
    assert_same_rows(lookup_join(df, lookup, ["k"]), [(1, "one")])


def test_intersect_groups_returns_common_members(spark, dice):
    left, right = (
        {
            (dice.choice([0, 0, 0, dice.randrange(9)]), dice.randrange(40))
            for _ in range(90)
        }
        for _ in "lr"
    )
    pairs = [(a, b) for a in range(10) for b in range(0, 10, 3)]
    member_dfs = create_df(spark, left, "a int, member int"), create_df(
        spark, right, "b int, member int"
    )
    result = intersect_groups(
        create_df(spark, pairs, "a int, b int"), *member_dfs, "member"
    ).select("a", "b", "member")
    assert_same_rows(
        result,
        [
            (a, b, m)
            for a, b in pairs
            for m in range(40)
            if (a, m) in left and (b, m) in right
        ],
    )


@pytest.mark.parametrize("rows_per_task", ["20", "100000"])
def test_connected_components_on_long_chain_star_and_cycle(
    spark, settings, rows_per_task
):
    chain = range(1500)
    star = range(2000, 2400)
    cycle = [7, 8, 9]
    edges = [("x", a, b) for a, b in pairwise(chain)] + [
        ("x", star[0], leaf) for leaf in star
    ]
    edges += [("y", a, b) for a, b in pairwise(cycle * 2)] + [("y", 1, 1)]
    with settings({"spark.forecourt.rowsPerTask": rows_per_task}):
        labelled = collect_rows(
            connected_components(create_df(spark, edges, "scope string, a int, b int"))
        )
    components = [
        sorted(node for _, node, _ in rows)
        for rows in group_by(labelled, lambda row: row[::2]).values()
    ]
    assert sorted(components) == [list(chain), cycle, list(star)]


@pytest.mark.parametrize("rows_per_task", ["25", "100000"])
def test_find_rejections_with_hot_token_and_dependency_chain(
    spark, settings, dice, rows_per_task
):
    hot_requests = [
        (
            "x",
            n,
            n // 2,
            ["hot", f"t{dice.randrange(9)}"],
            [(f"t{n % 9}", 0), ("hot", n // 2 - 20)],
        )
        for n in range(300)
    ]
    chained_requests = [
        ("y", n, n, [f"c{n}"], [(f"c{n - 1}", 0)]) for n in range(300, 390)
    ]
    admitted, expected = [], []
    for request in hot_requests + chained_requests:
        scope, request_id, _, _, probes = request
        matches = [
            (t, a[1])
            for t, since in probes
            for a in admitted
            if a[0] == scope and t in a[3] and a[2] >= since
        ]
        (
            expected.append((request_id, *matches[0]))
            if matches
            else admitted.append(request)
        )
    schema = """scope string, id bigint, at bigint,
        claims array<string>, probes array<struct<token:string, since:bigint>>"""
    with settings({"spark.forecourt.rowsPerTask": rows_per_task}):
        assert_same_rows(
            find_rejections(create_df(spark, hot_requests + chained_requests, schema)),
            expected,
        )


@pytest.mark.parametrize(
    "interval", [timedelta(minutes=5), timedelta(hours=7), timedelta(days=2)]
)
@pytest.mark.parametrize("rows_per_task", ["200", "100000"])
def test_throttle_with_hot_key_spanning_multiple_days(
    spark, settings, dice, interval, rows_per_task
):
    start = parse_utc("2025-03-01")
    times = sorted(
        start + timedelta(milliseconds=500 * dice.randrange(900_000))
        for _ in range(9000)
    )
    rows = [
        (dice.choice(["hot", "hot", "warm", f"cold{dice.randrange(500)}"]), time, n)
        for n, time in enumerate(times)
    ]
    initial_state = {"hot": start - timedelta(minutes=1), "gone": start}
    last_emitted_at = dict(initial_state)
    expected = []
    for key, time, n in rows:
        if key not in last_emitted_at or time - last_emitted_at[key] >= interval:
            last_emitted_at[key] = time
            expected.append((key, time, n))
    state_df = create_df(spark, initial_state.items(), "key string, time timestamp")
    messages_df = create_df(spark, rows, "key string, time timestamp, n int")
    with settings({"spark.forecourt.rowsPerTask": rows_per_task}):
        assert_same_rows(
            throttle(messages_df, ["key"], "time", "n", interval, state_df), expected
        )


def test_apply_filters(spark):
    df = create_df(
        spark,
        [(n, "own", ("link", n % 2), ("dealer",)) for n in range(6)],
        FILTER_SCHEMA,
    )

    def get_matching_ids(filters, **options):
        return sorted(
            row[0]
            for row in collect_rows(
                apply_filters(df, filters, ["link", "dealer"], **options)
            )
        )

    assert get_matching_ids(
        {"n_start": "1", "n_end": 4, "odd": 1, "colour": "red"}
    ) == [1, 3]
    assert get_matching_ids({"name": "dealer"}) == list(range(6))
    assert get_matching_ids({"name": "link"}) == get_matching_ids({"name": "own"}) == []
    with pytest.raises(UnknownFilter):
        get_matching_ids({"colour": "red"}, strict=True)


def test_apply_mapping_returns_null_for_missing_source_columns(spark):
    df = create_df(spark, [("v", 2)], "`Stock No.` string, n int")
    mapped_df = apply_mapping(
        df,
        {
            "stock_no": "STOCK NO.",
            "colour": "Paint",
            "vin": None,
            "twice": col("n") * 2,
        },
    )
    assert mapped_df.columns == ["stock_no", "colour", "vin", "twice"]
    assert_same_rows(mapped_df, [("v", None, None, 4)])


def test_generated_ids_are_unique_and_greater_than_existing_ids(spark):
    ids = [
        value
        for (value,) in collect_rows(
            spark.range(0, 5000, 1, 7).select(generate_id(above=90))
        )
    ]
    assert len(set(ids)) == 5000
    assert min(ids) == 91


def test_with_ids_raises_on_unmatched_key(spark):
    lookup = create_df(spark, [("a", 1)], "code string, code_id bigint")
    with pytest.raises(PySparkException, match="no code_id"):
        with_ids(
            create_df(spark, [("a",), ("b",)], "code string"),
            lookup,
            ["code"],
            "code_id",
        ).collect()
