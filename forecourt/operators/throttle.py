"""Throttle rows to at most one per key per interval.

A row is emitted if at least one interval has elapsed since the last emitted row, so each decision
depends on the previous one. To avoid processing a hot key in a single task, its timestamps are
bucketed by day. Only rows in a bucket's first interval can be suppressed by the previous bucket, so
each bucket maps every candidate first emission (entry) to the resulting last emission (exit). These
small summaries are chained per key, after which each bucket is processed independently.

Sizes are checked first. A key so dense that even its buckets or summaries are too large for a task
falls back to join-based pointer jumping, which takes O(log n) iterations for n emitted rows.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    sort_array,
    transform,
    unix_micros,
    when,
)

from forecourt.functions import lists
from forecourt.functions.base import make_struct
from forecourt.functions.times import to_micros
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import semi_join, anti_join, lookup_join
from forecourt.operators.ordered import (
    descending_key,
    running_last_non_null,
    aggregate_preceding_rows,
)
from forecourt.session import rows_per_task
from forecourt.storage.scratch import materialize

Stage = Callable[[DataFrame], DataFrame]

_MIN_TIME_SENTINEL = -(1 << 62)
# Per-task limits on collected timestamps and timestamp comparisons, as multiples of the task's row limit.
_MAX_TIMESTAMPS_PER_ROW = 2
_MAX_COMPARISONS_PER_ROW = 1000


def throttle(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    tiebreaker_col: str,
    interval: timedelta,
    last_emitted: DataFrame,
    stage: Stage = materialize,
) -> DataFrame:
    """Return the rows to emit. `last_emitted` has at most one row per key, holding its last emission time."""
    interval_us = to_micros(interval)
    previous = last_emitted.select(*key_cols, unix_micros(time_col).alias("_passed"))
    deduplicated = first_per_key(
        df, [*key_cols, time_col], [tiebreaker_col]
    ).withColumn("_at", unix_micros(time_col))
    eligible = stage(
        lookup_join(deduplicated, previous, key_cols)
        .where(f"_passed IS NULL OR _at >= _passed + {interval_us}")
        .drop("_passed")
    )
    timestamps = eligible.select(*key_cols, "_at")

    dense_keys = _find_dense_keys(timestamps, key_cols, interval_us)
    if dense_keys.isEmpty():
        emitted = _throttle_by_day_buckets(timestamps, key_cols, interval_us)
    else:
        dense_keys = stage(dense_keys)
        emitted = _throttle_by_day_buckets(
            anti_join(timestamps, dense_keys, key_cols), key_cols, interval_us
        )
        emitted = emitted.union(
            _throttle_by_pointer_jumping(
                semi_join(timestamps, dense_keys, key_cols),
                key_cols,
                interval_us,
                stage,
            )
        )
    return eligible.join(emitted, [*key_cols, "_at"]).select(*df.columns)


def _find_dense_keys(
    timestamps: DataFrame, key_cols: Sequence[str], interval_us: int
) -> DataFrame:
    row_limit = rows_per_task(timestamps.sparkSession)
    bucket_start = _bucket_start("_at", interval_us)
    bucket_counts = timestamps.groupBy(*key_cols, bucket_start).agg(
        count("*").alias("times"),
        (count_if(col("_at") < bucket_start + interval_us) + 1).alias("entries"),
    )
    max_array_size = greatest(F.max("times"), F.sum("entries"))
    max_comparisons = F.max(col("times").cast("double") * col("entries"))
    too_large = (max_array_size > row_limit * _MAX_TIMESTAMPS_PER_ROW) | (
        max_comparisons > row_limit * _MAX_COMPARISONS_PER_ROW
    )
    return (
        bucket_counts.groupBy(*key_cols)
        .agg(too_large.alias("too_large"))
        .where("too_large")
        .select(*key_cols)
    )


def _throttle_by_day_buckets(
    timestamps: DataFrame, key_cols: Sequence[str], interval_us: int
) -> DataFrame:
    buckets = timestamps.groupBy(
        *key_cols, _bucket_start("_at", interval_us).alias("_day")
    ).agg(sort_array(collect_list("_at")).alias("times"))

    def get_last_emission(entry: Column) -> Column:
        return aggregate(
            "times",
            entry,
            lambda last_ts, ts: when(ts >= last_ts + interval_us, ts).otherwise(
                last_ts
            ),
        )

    entry_candidates = F.filter(
        "times",
        lambda _, i: (i == 0) | (get("times", i - 1) < col("_day") + interval_us),
    )
    transitions = transform(
        entry_candidates,
        lambda entry: make_struct(entry=entry, exit=get_last_emission(entry)),
    )
    summaries = (
        buckets.select(*key_cols, transitions.alias("routes"))
        .groupBy(*key_cols)
        .agg(collect_list("routes").alias("routes"))
    )
    sentinel = make_struct(entry=lit(_MIN_TIME_SENTINEL), exit=lit(_MIN_TIME_SENTINEL))
    selected = _greedy_select(
        sort_array(flatten("routes")),
        sentinel,
        lambda prev, curr: curr["entry"] >= prev["exit"] + interval_us,
    )
    bucket_entries = summaries.select(
        *key_cols, explode(selected["entry"]).alias("entry")
    ).withColumn("_day", _bucket_start("entry", interval_us))

    emitted = _greedy_select(
        col("times"), col("entry"), lambda last_ts, ts: ts >= last_ts + interval_us
    )
    return buckets.join(bucket_entries, [*key_cols, "_day"]).select(
        *key_cols, explode(emitted).alias("_at")
    )


def _throttle_by_pointer_jumping(
    timestamps: DataFrame, key_cols: Sequence[str], interval_us: int, stage: Stage
) -> DataFrame:
    """Link each timestamp to the next eligible one, then double the jump distance and emitted set per iteration."""
    probes = timestamps.selectExpr(*key_cols, f"_at + {interval_us} AS _moment", "_at")
    candidates = timestamps.selectExpr(*key_cols, "_at AS _moment", "_at AS _offer")
    descending_order = [descending_key("_moment"), col("_offer").isNull()]
    timeline = probes.unionByName(candidates, allowMissingColumns=True)
    successors = aggregate_preceding_rows(
        timeline, key_cols, descending_order, _to=running_last_non_null("_offer")
    )
    pointers = stage(
        successors.select(*key_cols, "_at", "_to").dropna(subset=["_at", "_to"])
    )

    emitted = timestamps.groupBy(*key_cols).agg(F.min("_at").alias("_at"))
    while not pointers.isEmpty():
        emitted = stage(
            emitted.union(
                semi_join(pointers, emitted, [*key_cols, "_at"]).select(
                    *key_cols, "_to"
                )
            )
        )
        next_hops = pointers.selectExpr(*key_cols, "_at AS _to", "_to AS _further")
        pointers = stage(
            lookup_join(pointers, next_hops, [*key_cols, "_to"], "inner").selectExpr(
                *key_cols, "_at", "_further AS _to"
            )
        )
    return emitted


def _bucket_start(time_col: str, interval_us: int) -> Column:
    """Floor a timestamp to its bucket. Buckets span one day or one interval, whichever is longer."""
    return col(time_col) - pmod(
        time_col, lit(max(to_micros(timedelta(days=1)), interval_us))
    )


def _greedy_select(
    items: Column, initial: Column, can_follow: Callable[[Column, Column], Column]
) -> Column:
    """Return `initial`, then each item of a sorted array for which `can_follow(last_selected, item)` is true."""
    return aggregate(
        items,
        array(initial),
        lambda acc, item: when(
            can_follow(lists.find_last(acc), item), array_append(acc, item)
        ).otherwise(acc),
    )
