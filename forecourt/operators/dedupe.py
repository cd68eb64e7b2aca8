"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from forecourt.functions.base import ColumnOrName, to_column


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in the given order. Null keys are treated as equal.

    Spark optimizes this pattern into a window group limit before the shuffle, so each map task emits
    at most one row per key and a hot key never sends all of its rows to one reducer.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    return first_per_key(df, key, [to_column(column).desc() for column in order])
