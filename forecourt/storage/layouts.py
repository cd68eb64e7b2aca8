"""Warehouse output definitions: typed tables and file outputs for downstream systems."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from forecourt.functions.delimited import CRLF
from forecourt.operators.sizing import estimate_size_bytes, repartition_if_small
from forecourt.session import shuffle_partitions

CSV_WITH_HEADER = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Disable Hadoop's hidden checksum files, which would double the file count on a mounted file system.
_NO_SIDECAR_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Estimated size thresholds: tiny outputs fit in one task; outputs above the medium threshold fill many tasks.
_TINY_OUTPUT_BYTES = 4 << 20
_MEDIUM_OUTPUT_BYTES = 1 << 30


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's columns or types don't match the target schema."""


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance a large input to avoid writing many small files when each task has only a few rows left."""
    return (
        df.hint("rebalance") if estimate_size_bytes(df) > _MEDIUM_OUTPUT_BYTES else df
    )


def is_medium_sized(df: DataFrame) -> bool:
    """Return whether `df` is in the size range that `FolderOutput` samples and range-partitions unless `even` is set."""
    return _TINY_OUTPUT_BYTES < estimate_size_bytes(df) <= _MEDIUM_OUTPUT_BYTES


@dataclass(frozen=True)
class Table:
    """A Parquet table definition. Tables with a `key` support upserts, using null-safe key comparison.

    Data files may contain extra columns prefixed with '_', where loaders store row-level metadata.
    """

    name: str
    columns: str
    key: Sequence[str] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, which the optimizer can prune from joins and unions."""
        nulls = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        return spark.range(0).selectExpr(*nulls).limit(0)

    def widened(self, column_types: Mapping[str, str]) -> "Table":
        """Return this table definition extended with any of the given columns it doesn't already have."""
        new_columns = [
            f"{name} {data_type}"
            for name, data_type in column_types.items()
            if name not in self.schema.names
        ]
        return (
            Table(self.name, ", ".join([self.columns, *new_columns]), self.key)
            if new_columns
            else self
        )

    def completed(self, df: DataFrame) -> DataFrame:
        """Add any table columns missing from `df` as typed nulls."""
        missing = [field for field in self.schema if field.name not in df.columns]
        return df.selectExpr(
            "*",
            *[
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in missing
            ],
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df`, raising `SchemaMismatch` if any is missing or has the wrong type."""
        actual_types = dict(df.dtypes)
        mismatched = [
            f.name
            for f in self.schema
            if actual_types.get(f.name) != f.dataType.simpleString()
        ]
        if mismatched:
            raise SchemaMismatch(
                f"columns of {self.name} that are missing or have another type: {mismatched}"
            )
        return df.select(*self.schema.names)


@dataclass(frozen=True)
class FolderOutput:
    """A file output partitioned into directories by the `by` columns.

    `one_file` writes a single file per partition, for consumers that require it. `order` sorts
    each partition's rows across all of its files, and `omit` lists sort-only columns to drop before
    writing. `spread_by` is a subset of `by` that is enough to distribute a tiny output across
    tasks. `even` declares that every partition is small relative to a task's share of the rows, so
    no skew handling is needed.
    """

    name: str
    by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    one_file: bool = False
    order: Sequence[str] = ()
    omit: Sequence[str] = ()
    spread_by: Sequence[str] = ()
    even: bool = False

    def write(self, df: DataFrame, path: str) -> None:
        options = {"timeZone": "UTC", **self.options}
        if self.by:
            options |= _NO_SIDECAR_OPTIONS
            df = (
                self._grouped(df)
                .sortWithinPartitions(*self.by, *self.order)
                .drop(*self.omit)
            )
        else:
            df = compact_partitions(df)
        df.write.format(self.format).options(**options).partitionBy(*self.by).save(path)

    def _grouped(self, df: DataFrame) -> DataFrame:
        """Co-locate each output partition's rows so that tasks don't each open a file in every directory.

        Skewed partitions must still be split across tasks. Rebalancing does that in one pass, but it is
        size-based and would assign a medium output with thousands of directories to only a few tasks. Range
        partitioning keeps all tasks busy and preserves ordering, at the cost of a sampling pass.
        """
        size_bytes = estimate_size_bytes(df)
        num_partitions = shuffle_partitions(df.sparkSession)
        if self.one_file or size_bytes <= _TINY_OUTPUT_BYTES:
            return df.repartition(num_partitions, *(self.spread_by or self.by))
        if self.even:
            return df.repartition(num_partitions, *self.by)
        if self.order or size_bytes <= _MEDIUM_OUTPUT_BYTES:
            return df.repartitionByRange(
                num_partitions,
                *self.by,
                *(self.order or [xxhash64(*_quoted_columns(df))]),
            )
        return df.hint("rebalance", *self.by)


@dataclass(frozen=True)
class WholeFileOutput(FolderOutput):
    """An output with one file per row, containing the row's single text column and a trailing line ending."""

    format: str = "text"
    options: Mapping[str, str] = field(
        default_factory=lambda: {"maxRecordsPerFile": "1", "lineSep": CRLF}
    )

    def _grouped(self, df: DataFrame) -> DataFrame:
        return repartition_if_small(df, *_quoted_columns(df))


def _quoted_columns(df: DataFrame) -> list[str]:
    return [f"`{name}`" for name in df.columns]
