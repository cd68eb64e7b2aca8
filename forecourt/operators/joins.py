"""Skew-tolerant joins against lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join `df` with `lookup_df` so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. An aggregation on the join key just before
    or after the join would prevent that. Adding the key's hash to the join condition forces dedicated
    shuffles, and a leading numeric column is also the fastest to sort by. The key columns are still
    compared directly, so filters on them are pushed down to the scans of both sides.
    Spark still broadcasts a side whose estimated or measured size is below the broadcast threshold.

    With `null_safe`, null join keys match each other.
    """
    # Only hash columns whose types match, since equal values of different types hash differently.
    hash_columns = [
        name
        for name in on
        if df.schema[name].dataType == lookup_df.schema[name].dataType
    ]
    key_hash = f"xxhash64({', '.join(['0', *hash_columns])})"
    eq_op = "<=>" if null_safe else "="
    right = lookup_df.selectExpr(
        f"{key_hash} AS _its_hash", *[f"{name} AS _its_{name}" for name in on], "*"
    ).drop(*on)
    join_condition = " AND ".join(
        ["_hash = _its_hash", *[f"{name} {eq_op} _its_{name}" for name in on]]
    )
    joined = df.selectExpr("*", f"{key_hash} AS _hash").join(
        right, expr(join_condition), how
    )
    return joined.drop("_hash", "_its_hash", *[f"_its_{name}" for name in on])


def semi_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows whose join key exists in `lookup_df`."""
    return lookup_join(df, lookup_df.select(*on).distinct(), on, "left_semi", null_safe)


def anti_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows whose join key does not exist in `lookup_df`."""
    return lookup_join(df, lookup_df.select(*on).distinct(), on, "left_anti", null_safe)


def flag_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    flag: str,
    null_safe: bool = False,
) -> DataFrame:
    """Add a boolean column, named by `flag`, indicating whether each row's join key exists in `lookup_df`."""
    lookup_keys = lookup_df.select(*on).distinct().withColumn(flag, lit(True))
    return lookup_join(df, lookup_keys, on, null_safe=null_safe).fillna({flag: False})


def intersect_groups(
    pairs: DataFrame, left: DataFrame, right: DataFrame, member_column: str
) -> DataFrame:
    """Return the members common to both groups for each (left group, right group) pair.

    `pairs` has two columns, which are also the group columns of `left` and `right`. Each pair is
    joined to its smaller group first, so its cost is bounded by the size of that group.
    """
    left_group, right_group = pairs.columns
    pair_sizes = pairs
    for side, group, size_column in (
        (left, left_group, "_left"),
        (right, right_group, "_right"),
    ):
        pair_sizes = lookup_join(
            pair_sizes,
            side.groupBy(group).agg(count("*").alias(size_column)),
            [group],
            "inner",
        )
    left_candidates = lookup_join(
        pair_sizes.where("_left <= _right"), left, [left_group], "inner"
    )
    right_candidates = lookup_join(
        pair_sizes.where("_left > _right"), right, [right_group], "inner"
    )
    return (
        lookup_join(left_candidates, right, [right_group, member_column], "inner")
        .unionByName(
            lookup_join(right_candidates, left, [left_group, member_column], "inner")
        )
        .drop("_left", "_right")
    )
