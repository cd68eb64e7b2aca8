"""Unified zones, which store records from all partners in one common schema per record type."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    explode,
    lit,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from forecourt.functions import lists
from forecourt.functions.base import ColumnOrName
from forecourt.functions.coercion import coerce
from forecourt.functions.numbers import null_to_zero
from forecourt.functions.times import ISO_DATE, utc_date
from forecourt.operators.rules import filter_accepted
from forecourt.session import shuffle_partitions
from forecourt.storage.files import FileSystem
from forecourt.storage.layouts import (
    FolderOutput,
    SchemaMismatch,
    Table,
    is_medium_sized,
)
from forecourt.storage.run import Run
from forecourt.storage.scratch import materialize
from forecourt.storage.snapshot import Snapshot
from forecourt.storage.warehouse import Warehouse

# A formatter converts a partner's input to records with unqualified column names. Rejected records
# stay in its output with a `reason` and, optionally, the offending text in `raw`.
Formatter = Callable[[DataFrame], DataFrame]

ARRIVAL_ORDER = ("landed_at", "source", "file_id", "position")

_LINEAGE_SCHEMA = "source string, file_id bigint, position int, landed_at timestamp, dealer_code string, path string"
_QUARANTINE = Table("quarantine", f"{_LINEAGE_SCHEMA}, raw string, reason string")
# Tasks stay balanced without splitting output partitions as long as none exceeds this fraction of a task's rows.
_SMALL_PARTITION_SHARE = 0.25


@dataclass(frozen=True)
class Zone:
    """A catalog of target tables and their columns. Columns are stored under the qualified name `table|column`."""

    name: str
    tables: Mapping[str, str]

    @cached_property
    def columns(self) -> dict[str, StructField]:
        """The zone's schema fields, keyed by unqualified column name."""
        return {
            field.name: StructField(f"{table}|{field.name}", field.dataType)
            for table, ddl in {"lineage": _LINEAGE_SCHEMA, **self.tables}.items()
            for field in StructType.fromDDL(ddl)
        }

    @property
    def folder(self) -> FolderOutput:
        return FolderOutput(
            self.name,
            by=("source", "dealer_code", "landing_date"),
            spread_by=("source", "dealer_code"),
        )

    def validate(self, df: DataFrame) -> None:
        """Raise `SchemaMismatch` on mistyped columns, or unknown ones that would otherwise be silently dropped."""
        expected_types = {
            name: field.dataType.simpleString() for name, field in self.columns.items()
        }
        invalid_cols = [
            name
            for name, data_type in df.drop("reason", "raw").dtypes
            if expected_types.get(name) != data_type
        ]
        if invalid_cols:
            raise SchemaMismatch(
                f"columns that {self.name} doesn't know, or not with this type: {invalid_cols}"
            )

    def typed(
        self,
        string_cols: Sequence[str] | Mapping[str, ColumnOrName],
        date_format: str = ISO_DATE,
    ) -> dict[str, Column]:
        """Coerce string columns to the zone's types, given their names or a mapping of zone column to source column."""
        column_map = (
            string_cols
            if isinstance(string_cols, Mapping)
            else {name: name for name in string_cols}
        )
        return {
            name: coerce(col, self.columns[name].dataType.simpleString(), date_format)
            for name, col in column_map.items()
        }

    def combine(self, dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
        """Validate each source's records against the schema, tag them with their `source` and union them."""
        for df in dfs_by_source.values():
            self.validate(df)
        tagged_dfs = [
            df.withColumn("source", lit(source)) for source, df in dfs_by_source.items()
        ]
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )

    def flatten(self, df: DataFrame) -> DataFrame:
        """Rename columns to their qualified `table|column` names and add the partition columns."""
        self.validate(df)
        select_exprs = [
            f"{name} AS `{self.columns[name].name}`"
            for name in df.columns
            if name in self.columns
        ]
        return df.withColumn("landing_date", utc_date("landed_at")).selectExpr(
            *select_exprs, *self.folder.by
        )

    def findings(
        self, rejected_df: DataFrame, non_null_counts: Mapping[str, int]
    ) -> DataFrame:
        """Report missing columns, all-null columns and rejection counts by reason as (finding, subject, rows).

        `non_null_counts` has a count per column of the accepted records. Without any values, no column is reported.
        """
        column_findings = [
            f"'{'all_null_column' if name in non_null_counts else 'missing_column'}', '{field.name}', 0L"
            for name, field in self.columns.items()
            if not field.name.startswith("lineage|") and not non_null_counts.get(name)
        ]
        findings_df = rejected_df.selectExpr(
            "'dropped' AS finding", "reason AS subject", "1L AS rows"
        )
        if column_findings and any(non_null_counts.values()):
            findings_df = findings_df.union(
                rejected_df.sparkSession.sql(
                    f"SELECT stack({len(column_findings)}, {', '.join(column_findings)})"
                )
            )
        return findings_df.groupBy("finding", "subject").agg(
            F.sum("rows").alias("rows")
        )

    def publish(self, run: Run, formatted_df: DataFrame) -> Future[str]:
        """Write accepted records to the zone, quarantine rejected records and report on both.

        Metrics are observed during the two writes to avoid another scan: the quarantine write measures
        partition skew, and the zone write counts non-null values per column.
        """
        spark = formatted_df.sparkSession
        skew_observation = Observation()
        count_observation = Observation()
        count_exprs = [
            count(name).alias(name)
            for name in formatted_df.columns
            if name in self.columns
        ]
        accepted_df = self.flatten(
            filter_accepted(formatted_df).observe(count_observation, *count_exprs)
        )
        if is_medium_sized(accepted_df):
            quarantine_future = _quarantine(
                run,
                formatted_df.observe(
                    skew_observation, _largest_partition_share().alias("largest")
                ),
            )
            quarantine_future.result()
            is_balanced = (
                skew_observation.get["largest"] * shuffle_partitions(spark)
                <= _SMALL_PARTITION_SHARE
            )
        else:
            quarantine_future, is_balanced = _quarantine(run, formatted_df), False
        write_future = run.publish(replace(self.folder, even=is_balanced), accepted_df)

        def report_findings() -> None:
            path = write_future.result()
            # Spark prunes an observation below a shuffle that turns out to be empty.
            output_entries = FileSystem(spark, path).names(path)
            run.report(
                "findings",
                self.findings(
                    quarantine_future.result(),
                    count_observation.get if output_entries else {},
                ),
            )

        run.meanwhile(report_findings)
        return write_future

    def read(self, spark: SparkSession, *folders: str) -> DataFrame:
        """Read run folders with the full zone schema and unqualified column names. Spark skips temporary files."""
        df = spark.read.schema(StructType(list(self.columns.values()))).parquet(
            *folders, recursiveFileLookup=True
        )
        return df.toDF(*self.columns)

    def unloaded(self, run: Run, snapshot: Snapshot) -> DataFrame | None:
        """Read the committed folders this job has not loaded yet in a single scan; return None if there are none."""
        ledger = Table(f"{run.job}_folders", "run string")
        spark = snapshot.spark
        loaded_runs = {row.run for row in run.read(ledger).collect()}
        new_folders = {
            name: path
            for path in snapshot.folders(self.name)
            if (name := path.rpartition("=")[2]) not in loaded_runs
        }
        if not new_folders:
            return None
        run.append(
            ledger, spark.range(1).select(explode(lit(list(new_folders))).alias("run"))
        )
        return self.read(spark, *new_folders.values())

    def compact(self, warehouse: Warehouse) -> None:
        """Compact the files of multiple runs per source, dealer and day. Loaders skip the compacted copies."""
        with warehouse.run("compact") as run:
            if folders := run.folders(self.folder):
                run.publish(
                    self.folder,
                    self.flatten(self.read(warehouse.spark, *folders)),
                    replace=True,
                )

    def ingest(
        self,
        source: str,
        input_df: DataFrame,
        formatter: Formatter,
        target: str | None,
        write_extra_outputs: Callable[[Run, DataFrame], None] | None = None,
    ) -> DataFrame:
        """Format and publish the files the zone has not ingested yet, and return their accepted records.

        `write_extra_outputs` is called with the run and the formatter's output, and can add outputs to the run.
        """
        with Warehouse(input_df.sparkSession, target).run(f"{source}_format") as run:
            position_col = next(
                (name for name in ("line_no", "record_no") if name in input_df.columns),
                None,
            )
            new_df = (
                run.unseen_rows(input_df, ["file_id"], position_col)
                if position_col
                else run.unseen(input_df, "file_id")
            )
            formatted_df = formatter(new_df).withColumn("source", lit(source))
            self.validate(formatted_df)
            formatted_df = materialize(formatted_df)
            self.publish(run, formatted_df)
            if write_extra_outputs:
                write_extra_outputs(run, formatted_df)
        return filter_accepted(formatted_df)


def format_feeds(
    run: Run, files_df: DataFrame, formatters: Mapping[str, Formatter]
) -> dict[str, DataFrame]:
    """Format the job's unprocessed files and return their records by feed. Feeds with no new files are omitted."""
    new_files_df = run.unseen(files_df, "feed", "file_id", ledger=f"{run.job}_files")
    feeds = sorted(row.feed for row in new_files_df.select("feed").distinct().collect())
    return {
        feed: formatters[feed](new_files_df.where(F.col("feed") == feed).drop("feed"))
        for feed in feeds
    }


def _quarantine(run: Run, formatted_df: DataFrame) -> Future[DataFrame]:
    projected_df = formatted_df.select(
        *[name for name in _QUARANTINE.schema.names if name in formatted_df.columns]
    )
    return run.quarantine(
        _QUARANTINE.empty(formatted_df.sparkSession).unionByName(
            projected_df, allowMissingColumns=True
        )
    )


def _largest_partition_share() -> Column:
    """Build an aggregate estimating the largest partition's share of accepted records; 0 if no partition dominates."""
    partition_hash = when(
        F.col("reason").isNull(),
        xxhash64("source", "dealer_code", utc_date("landed_at")),
    )
    # Take the top two, since one may be the null hash of the rejected records.
    largest_partition = lists.first(
        call_function("approx_top_k", partition_hash, lit(2)),
        lambda entry: entry["item"].isNotNull(),
    )
    return null_to_zero(try_divide(largest_partition["count"], count(partition_hash)))
