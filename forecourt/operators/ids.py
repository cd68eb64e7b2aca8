"""Surrogate key generation and lookup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from forecourt.operators.joins import lookup_join

_MAX_TASKS = 1 << 20
_MAX_ROWS_PER_TASK = 1 << 33


def generate_id(above: int) -> Column:
    """Generate unique, non-consecutive ids greater than `above` without a shuffle.

    Hashing the natural key would cause collisions in tables with billions of rows. These ids depend
    on partitioning, so write the rows once and read them back instead of recomputing them.
    """
    partition_id = spark_partition_id()
    row_index = monotonically_increasing_id() % _MAX_ROWS_PER_TASK
    return when(
        partition_id < _MAX_TASKS, row_index * _MAX_TASKS + partition_id + above + 1
    ).otherwise(raise_error(f"ids can be made by at most {_MAX_TASKS} tasks"))


def with_ids(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    """Add each row's id from `lookup_df` by natural key. A missing id fails the job."""
    joined = lookup_join(df, lookup_df.select(*key, id_column), key, null_safe=True)
    error_message = concat(lit(f"no {id_column} for "), to_json(struct(*key)))
    return joined.withColumn(id_column, coalesce(id_column, raise_error(error_message)))
