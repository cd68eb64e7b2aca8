"""Skew-tolerant running aggregates and row numbers.

A regular window sends each group to a single task. Here, oversized groups are range-partitioned
into buckets at sampled boundaries. The window runs separately on each bucket, and the contribution
of earlier buckets is added from a summary with one row per bucket. There are at most a few buckets
per shuffle partition regardless of data volume, so the summary can be broadcast.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    greatest,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from forecourt.functions.base import ColumnOrName, to_column, alias_columns
from forecourt.operators.joins import lookup_join
from forecourt.session import rows_per_task, shuffle_partitions

_RANDOM_RANGE = 1 << 40
_BOUNDARIES_PER_PARTITION = 4
_BOUNDARY_FORMAT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class RunningAggregate(NamedTuple):
    """An associative aggregate, defined over a window, over a whole bucket, and over two partial results."""

    value: Column
    in_window: Callable[[Column], Column]
    of_part: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def running_last_non_null(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        to_column(value),
        lambda x: last(x, ignorenulls=True),
        lambda x, sort_key: max_by(x, when(x.isNotNull(), sort_key)),
        lambda earlier, later: coalesce(later, earlier),
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(to_column(value), F.max, lambda x, _: F.max(x), greatest)


def total(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        to_column(value),
        F.sum,
        lambda x, _: F.sum(x),
        lambda a, b: coalesce(a + b, a, b),
    )


def descending_key(column: ColumnOrName) -> Column:
    """Return a sort key that reverses an integer column's order, for use in this module's `order` arguments."""
    return bitwise_not(column)


def aggregate_preceding_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add columns that aggregate the preceding rows in each group. They are null for a group's first row.

    `order` is ascending. `df` is evaluated more than once, so materialize it if it is expensive to compute.
    """
    bucket = _part(df, key, order)
    if bucket is None:
        return df.withColumns(
            {
                n: agg.in_window(agg.value).over(_before(key, order))
                for n, agg in aggs.items()
            }
        )

    bucketed = df.withColumn("_part", bucket)
    bucket_key = [*key, "_part"]
    prefix_aggs = (
        bucketed.where("_part > 0")
        .groupBy(*bucket_key)
        .agg(
            *[
                agg.of_part(agg.value, struct(*order)).alias(n)
                for n, agg in aggs.items()
            ]
        )
        .select(
            *bucket_key,
            *[
                agg.in_window(col(n)).over(_before(key, ["_part"])).alias(f"_{n}")
                for n, agg in aggs.items()
            ],
        )
    )
    local_aggs = bucketed.withColumns(
        {
            n: agg.in_window(agg.value).over(_before(bucket_key, order))
            for n, agg in aggs.items()
        }
    )
    return (
        lookup_join(local_aggs, broadcast(prefix_aggs), bucket_key, null_safe=True)
        .withColumns({n: agg.combine(col(f"_{n}"), col(n)) for n, agg in aggs.items()})
        .drop("_part", *[f"_{n}" for n in aggs])
    )


def with_row_numbers(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based `row_no` within each key (global if `key` is empty) and `group_rows`, the group's row count."""
    bucket = _part(df, key, order)
    if bucket is None:
        return df.withColumns(_numbers(key, order))

    bucketed = df.withColumn("_part", bucket)
    bucket_key = [*key, "_part"]
    bucket_sizes = bucketed.where("_part > 0").groupBy(*bucket_key).count()
    offsets = bucket_sizes.select(
        *bucket_key,
        F.sum("count").over(_before(key, ["_part"])).alias("_offset"),
        F.sum("count").over(Window.partitionBy(*key)).alias("_size"),
    )
    return (
        lookup_join(
            bucketed.withColumns(_numbers(bucket_key, order)),
            broadcast(offsets),
            bucket_key,
            null_safe=True,
        )
        .withColumns(
            {
                "row_no": expr("row_no + nvl(_offset, 0)"),
                "group_rows": coalesce("_size", "group_rows"),
            }
        )
        .drop("_part", "_offset", "_size")
    )


def _numbers(key: Sequence[str], order: Sequence[ColumnOrName]) -> dict[str, Column]:
    window = Window.partitionBy(*key).orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "row_no": row_number().over(window).cast("bigint"),
        "group_rows": F.count("*").over(full_window),
    }


def _before(key: Sequence[str], order: Sequence[ColumnOrName]) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _part(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> Column | None:
    """Return a bucket id that increases with `order` in large groups and is 0 elsewhere, or None if no group is large.

    About one in every `rows_per_task` rows is sampled as a boundary, up to a few per shuffle partition.
    A group is considered large if it has more than one boundary. Boundaries are embedded in the query
    plan as literals, so retried tasks assign the same buckets.
    """
    spark = df.sparkSession
    group_hash = xxhash64(lit(0), *key)
    sort_key = struct(
        group_hash.alias("group"),
        *alias_columns({f"by{i}": column for i, column in enumerate(order)}),
    )
    candidates = df.select(sort_key.alias("place")).withColumn(
        "draw", pmod(xxhash64("place"), lit(_RANDOM_RANGE))
    )
    if key:
        candidates = candidates.where(
            col("draw") < _RANDOM_RANGE // rows_per_task(spark)
        )
    sample = candidates.orderBy("draw").limit(
        _BOUNDARIES_PER_PARTITION * shuffle_partitions(spark)
    )
    bounds = [
        row[0]
        for row in sample.select(to_json("place", _BOUNDARY_FORMAT_OPTIONS)).collect()
    ]
    bounds_per_group = Counter(json.loads(bound)["group"] for bound in bounds)
    large_groups = sorted(
        hash_value for hash_value, count in bounds_per_group.items() if count > 1
    )
    if not large_groups:
        return None

    bounds_type = ArrayType(candidates.schema["place"].dataType)
    sorted_bounds = sort_array(
        from_json(lit(f"[{','.join(bounds)}]"), bounds_type, _BOUNDARY_FORMAT_OPTIONS)
    )
    steps = array(*[lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))])
    bucket_index = aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            try_element_at(sorted_bounds, acc + step) <= sort_key, acc + step
        ).otherwise(acc),
    )
    return when(group_hash.isin(large_groups), bucket_index + 1).otherwise(0)
