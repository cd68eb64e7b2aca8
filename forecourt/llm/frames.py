"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from forecourt.functions.base import alias_columns
from forecourt.operators.sizing import estimate_size_bytes
from forecourt.storage.scratch import materialize

DOCUMENT_KEY = ["doc", "variant"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_SPLIT_BYTES = 4 << 20


class NormalizedInput:
    """An operator's input, with its columns renamed to avoid collisions with intermediate columns."""

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self.rows = df.toDF(*[f"_input{index}" for index in range(len(self._names))])

    def name(self, name: str) -> str:
        """Resolve an input column to its internal name in `rows`."""
        lowercase_names = [column.lower() for column in self._names]
        if name.lower() not in lowercase_names:
            raise ValueError(f"there is no column {name!r} among {self._names}")
        return f"_input{self._names.index(name) if name in self._names else lowercase_names.index(name.lower())}"

    def __getitem__(self, name: str) -> Column:
        return col(self.name(name))

    def text(self, name: str) -> Column:
        """Return the column cast to string, with nulls replaced by empty strings."""
        return coalesce(self[name].cast("string"), lit(""))

    def keyed(self, id_column: str, text_column: str) -> DataFrame:
        """Return the rows with a non-null `DOCUMENT_KEY` that sorts by id.

        Rows with the same id but different text get distinct keys, and rows with a null id sort first.
        """
        text = self.text(text_column)
        surrogate_id = xxhash64(text).bitwiseOR(-(1 << 63))
        return self.rows.withColumns(
            {
                "doc": coalesce(self[id_column].cast("long"), surrogate_id),
                "variant": F.hash(text),
            }
        )

    def with_results(self, df: DataFrame, **results: Column) -> DataFrame:
        """Select the input columns of `df` under their original names, followed by the result columns."""
        replaced = {name.lower() for name in results}
        passthrough = {
            f"_input{index}": name
            for index, name in enumerate(self._names)
            if name.lower() not in replaced
        }
        # Restore names after the select, or an input column could be confused with an intermediate one a result uses.
        return df.select(*passthrough, *alias_columns(results)).toDF(
            *passthrough.values(), *results
        )


def stage(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_aggregate(df: DataFrame, aggregate_df: DataFrame, key: str) -> DataFrame:
    """Join `df` with an aggregate on the integer `key`, allowing Spark's skew join optimization to split hot keys.

    The optimization needs a fresh shuffle on both sides, so the key is bit-inverted to force one on the aggregate.
    """
    inverted_df = aggregate_df.withColumn("inverted", bitwise_not(key)).drop(key)
    return df.join(inverted_df, bitwise_not(key) == col("inverted")).drop("inverted")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` if it is too small for its scan to use every core; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_size_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest to use in place of the text in equality comparisons."""
    return unhex(substring(sha2(text, 256), 1, 32))
