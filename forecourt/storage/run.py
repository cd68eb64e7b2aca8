"""Building blocks for loaders: incremental reads, upsert, append, quarantine and publish."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, lit, struct, unix_micros

from forecourt.functions.base import ColumnOrName
from forecourt.operators.ids import generate_id, with_ids
from forecourt.operators.joins import semi_join, anti_join, lookup_join
from forecourt.operators.merge import MergePolicy, merge_versions_into
from forecourt.session import should_quarantine_continued_deliveries
from forecourt.storage.files import FileSystem
from forecourt.storage.layouts import FolderOutput, Table, compact_partitions
from forecourt.storage.scratch import materialize, scratch_path
from forecourt.storage.snapshot import Snapshot

_MAX_PARALLEL_WRITES = 12


class RowCountMismatch(RuntimeError):
    """Raised when the written row count differs from the expected count. Nothing is committed."""


class ContinuedDelivery(RuntimeError):
    """Raised when more rows arrive for a file or stock list already loaded as complete. Nothing is committed."""


class Run:
    """A single job's transaction against a warehouse.

    Reads see the pre-run snapshot. Each output can be written only once. Writes start immediately
    and run concurrently, returning a future that resolves to the written rows.
    """

    def __init__(self, before: Snapshot, job: str):
        self.job = job
        self.id = f"{before.commit_no + 1:06d}-{uuid.uuid4().hex[:12]}"
        self.entries: dict[str, dict] = {}
        self.used: dict[str, dict | None] = {}
        # Most jobs return a DataFrame that is evaluated after the run and may depend on the output of `unseen`.
        self.input_outlives_it = True
        self._before = before
        self._spark = before.spark
        self._pool = ThreadPoolExecutor(_MAX_PARALLEL_WRITES)
        self._work: list[Future] = []
        self._stages: list[str] = []

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, exc_type, *_) -> None:
        """Wait for background tasks, propagate the first error, and clean up this run's staged data."""
        try:
            for future in self._work if exc_type is None else ():
                future.result()
        finally:
            self._pool.shutdown(cancel_futures=True)
            for path in self._stages:
                FileSystem(self._spark, path).remove(path)

    def stored(self, table: Table) -> DataFrame | None:
        """Read a table from the pre-run snapshot, or return None if it has never been written."""
        self._use(table.name)
        return self._before.stored(table)

    def read(self, table: Table) -> DataFrame:
        """Read a table from the pre-run snapshot, or return an empty DataFrame if it has never been written."""
        self._use(table.name)
        return self._before.read(table)

    def touched(self, table: Table, df: DataFrame) -> DataFrame | None:
        """Like `stored`, but return only rows whose key appears in `df`."""
        self._use(table.name)
        return self._before.with_keys(table, df)

    def highest_id(self, table: Table, column: str) -> int:
        """Return the table's maximum ID before this run, or 0 if there is none."""
        self._use(table.name)
        return self._before.highest_id(table, column)

    def folders(self, output: FolderOutput) -> list[str]:
        """Return the directories published to `output` before this run."""
        self._use(output.name)
        return self._before.folders(output.name)

    def unseen(
        self,
        df: DataFrame,
        *key_columns: str,
        time: str = "landed_at",
        ledger: str | None = None,
    ) -> DataFrame:
        """Return input rows that no committed run of this job has processed, and record them in the ledger.

        Rows are identified by `key_columns` and `time`, which makes loads idempotent across reruns,
        overlapping landing ranges and redeliveries. Jobs that share a `ledger` process each row only
        once between them. Late-arriving rows, which are no newer than previously processed input,
        are also recorded in the table `<ledger>_late`.
        """
        key = [*key_columns, "landed_micros"]
        df = df.withColumn("landed_micros", unix_micros(time))
        ledger_table = _infer_table(ledger or f"{self.job}_inputs", df.select(*key))
        overlap, max_processed_micros = self._taken_since(ledger_table, df)
        if overlap is not None:
            df = anti_join(df, overlap, key, null_safe=True)
        self._take(ledger_table, df.select(*key).distinct(), max_processed_micros)
        return df.drop("landed_micros")

    def unseen_rows(
        self,
        df: DataFrame,
        delivery_key: Sequence[str],
        row_number_column: str,
        whole: bool = True,
    ) -> DataFrame:
        """Like `unseen`, but track multi-row deliveries in a bitmap indexed by `row_number_column`.

        This distinguishes the remainder of a partially processed delivery from a redelivery. Jobs that need
        complete deliveries (`whole`) can't process a remainder, so they either raise `ContinuedDelivery` or
        quarantine it in `<job>_continued`, depending on the session config.
        """
        row_index = f"nvl(bigint({row_number_column}), 0)"
        block_key = [*delivery_key, "landed_micros", "row_block"]
        block_exprs = [
            "unix_micros(landed_at) AS landed_micros",
            f"{row_index} >> 6 AS row_block",
        ]
        indexed = df.selectExpr(
            "*", *block_exprs, f"1L << int({row_index} & 63) AS row_bits"
        )
        ledger_table = _infer_table(
            f"{self.job}_inputs", indexed.select(*block_key, "row_bits")
        )
        overlap, max_processed_micros = self._taken_since(ledger_table, indexed)
        if overlap is not None:
            processed_bits = overlap.groupBy(*block_key).agg(
                bit_or("row_bits").alias("known_bits")
            )
            indexed = lookup_join(
                indexed, processed_bits, block_key, null_safe=True
            ).where("(nvl(known_bits, 0) & row_bits) = 0")
            remainder = semi_join(
                indexed, overlap, block_key[:-1], null_safe=True
            ).select(*df.columns)
            if whole and (example := remainder.select(*delivery_key).first()):
                if not should_quarantine_continued_deliveries(self._spark):
                    raise ContinuedDelivery(
                        f"{self.job} has already taken a part of {example.asDict()}"
                    )
                self.report("continued", remainder)
                indexed = anti_join(indexed, overlap, block_key[:-1], null_safe=True)
        self._take(
            ledger_table,
            indexed.groupBy(*block_key).agg(bit_or("row_bits").alias("row_bits")),
            max_processed_micros,
        )
        return indexed.select(*df.columns)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for reuse by several outputs. The result is readable until the run ends."""
        self._stages.append(path := scratch_path(self._spark))
        return materialize(df, path)

    def append(
        self, table: Table, df: DataFrame, id_column: str | None = None
    ) -> Future[DataFrame]:
        """Append rows, generating IDs in `id_column` if given. For a keyed table, the keys must not already exist."""
        if id_column:
            df = df.withColumn(
                id_column, generate_id(self.highest_id(table, id_column))
            )
        entry = self._use(table.name) or {"runs": [], "changes": []}
        if entry["changes"]:
            return self.upsert(table, df)
        return self._write_table(
            table, table.conform(df), runs=[*entry["runs"], self.id], changes=[]
        )

    def replace(self, table: Table, df: DataFrame) -> Future[DataFrame]:
        """Overwrite the table with `df`."""
        return self._write_table(table, table.conform(df), runs=[self.id], changes=[])

    def upsert(
        self, table: Table, df: DataFrame, delete: DataFrame | None = None
    ) -> Future[DataFrame]:
        """Upsert `df`, which must have one row per key, and delete the keys in `delete`."""
        entry = self._use(table.name)
        if entry is None:
            return self.replace(table, df)
        changes = table.conform(df).withColumn("_deleted", lit(False))
        if delete is not None:
            tombstones = delete.select(*table.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn(
            "_commit", lit(self._before.commit_no + 1).cast("bigint")
        )
        return self._write_table(
            table, changes, runs=entry["runs"], changes=[*entry["changes"], self.id]
        )

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows with the given keys."""
        self.upsert(table, self.read(table).limit(0), delete=keys)

    def insert_missing(
        self, table: Table, df: DataFrame, id_column: str | None = None
    ) -> Future[DataFrame]:
        """Insert rows whose key is not in the table, generating IDs in `id_column`. Expects one row per key."""
        existing = self.stored(table)
        if existing is not None:
            df = anti_join(df, existing, table.key, null_safe=True)
        return self.append(table, df, id_column)

    def resolve_ids(self, table: Table, df: DataFrame, id_column: str) -> DataFrame:
        """Add surrogate IDs to `df` from a key-to-ID mapping table, inserting any new keys into that table."""
        inserted = self.insert_missing(
            table, df.select(*table.key).distinct(), id_column
        ).result()
        return with_ids(
            df, self.read(table).unionByName(inserted), table.key, id_column
        )

    def merge(
        self,
        table: Table,
        versions: DataFrame,
        order_by: Sequence[ColumnOrName],
        policy: MergePolicy,
        id_column: str | None = None,
        overrule: bool = False,
    ) -> Future[DataFrame]:
        """Merge record versions into a table, assigning new keys a permanent ID in `id_column`.

        Values are stored with their `order_by` sort key, so an older version never overwrites them unless
        `overrule` is set. All jobs that merge into the same table must use the same kind of sort key.
        """
        sort_key_type = versions.select(struct(*order_by)).dtypes[0][1]
        target = self.with_notes(table, dict.fromkeys(policy.picks(), sort_key_type))
        merged = target.completed(
            merge_versions_into(
                self.touched(target, versions),
                versions,
                table.key,
                order_by,
                policy,
                overrule,
            )
        )
        if id_column:
            merged = merged.withColumn(
                id_column,
                coalesce(id_column, generate_id(self.highest_id(table, id_column))),
            )
        return self.upsert(target, merged)

    def with_notes(self, table: Table, metadata_types: Mapping[str, str]) -> Table:
        """Extend a table definition with its existing metadata columns and those in `metadata_types`."""
        return table.widened({**self._before.notes(table.name), **metadata_types})

    def publish(
        self, output: FolderOutput, df: DataFrame, replace: bool = False
    ) -> Future[str]:
        """Append files to `output`, or overwrite it if `replace` is set. The future resolves to the written path."""
        previous_runs = (
            [] if replace else (self._use(output.name) or {"runs": []})["runs"]
        )
        path = self._before.folder(output.name, self.id)

        def write() -> str:
            output.write(df, path)
            return path

        return self._start(
            output.name,
            {"runs": [*previous_runs, self.id], "schema": df.schema.jsonValue()},
            write,
        )

    def report(self, name: str, df: DataFrame) -> Future[DataFrame]:
        """Append this run's diagnostic rows to the table `<job>_<name>`."""
        return self.append(
            _infer_table(f"{self.job}_{name}", df), compact_partitions(df)
        )

    def quarantine(self, df: DataFrame) -> Future[DataFrame]:
        """Append rows with a non-null `reason` to the table `<job>_quarantine`."""
        return self.report("quarantine", df.where("reason IS NOT NULL"))

    def beyond_mark(
        self, df: DataFrame, id_column: str, upper_bound: int | None = None
    ) -> DataFrame:
        """Return rows with IDs above the job's high-water mark, up to `upper_bound` inclusive, and advance the mark."""
        name = f"{self.job}_{id_column}"
        ids = col(id_column)
        if checkpoint := self._use(name):
            df = df.where(ids > checkpoint["mark"])
        max_id = (
            df.where(lit(True) if upper_bound is None else ids <= upper_bound)
            .agg(F.max(ids))
            .first()[0]
        )
        if max_id is None:
            return df.limit(0)
        self.entries[name] = {"mark": max_id}
        return df.where(ids <= max_id)

    def expect_rows(
        self, written: Future[DataFrame], expected: DataFrame, label: str
    ) -> None:
        """Fail the run if the written row count differs from the row count of `expected`."""

        def check_row_count() -> None:
            combined = expected.selectExpr("true AS wanted").union(
                written.result().selectExpr("false AS wanted")
            )
            expected_count, actual_count = combined.selectExpr(
                "count_if(wanted)", "count_if(NOT wanted)"
            ).first()
            if expected_count != actual_count:
                raise RowCountMismatch(
                    f"{actual_count} {label} were written, but {expected_count} were expected"
                )

        self.meanwhile(check_row_count)

    def meanwhile(self, func: Callable) -> Future:
        """Run `func` in a background thread. The commit waits for it to finish."""
        self._work.append(
            future := self._pool.submit(inheritable_thread_target(self._spark)(func))
        )
        return future

    def _use(self, name: str) -> dict | None:
        return self.used.setdefault(name, self._before.outputs.get(name))

    def _taken_since(
        self, ledger: Table, df: DataFrame
    ) -> tuple[DataFrame | None, int | None]:
        """Return ledger entries in the time range of `df`, and the ledger's latest timestamp unless it predates `df`.

        Input is usually newer than everything already processed, in which case no join is needed.
        """
        if (ledger_df := self.stored(ledger)) is None:
            return None, None
        time = col("landed_micros")
        start, end = df.agg(F.min(time), F.max(time)).first()
        min_micros, max_micros = (
            ledger_df.where(time >= start).agg(F.min(time), F.max(time)).first()
        )
        if min_micros is None or min_micros > end:
            return None, max_micros
        # Materialize the overlap so Spark knows its size and can broadcast it if small, avoiding an input shuffle.
        materialize_fn = materialize if self.input_outlives_it else self.stage
        return materialize_fn(ledger_df.where(time.between(start, end))), max_micros

    def _take(
        self, ledger: Table, entries: DataFrame, max_processed_micros: int | None
    ) -> None:
        written = self.append(ledger, entries)
        if max_processed_micros is not None:
            late_entries = written.result().where(
                col("landed_micros") <= max_processed_micros
            )
            self.append(_infer_table(f"{ledger.name}_late", late_entries), late_entries)

    def _write_table(
        self, table: Table, df: DataFrame, runs: list[str], changes: list[str]
    ) -> Future[DataFrame]:
        def write() -> DataFrame:
            written = materialize(df, self._before.folder(table.name, self.id))
            return (
                written.where("NOT _deleted").select(*table.schema.names)
                if changes
                else written
            )

        columns = " ".join(self.with_notes(table, {}).columns.split())
        entry = {
            "columns": columns,
            "key": list(table.key),
            "runs": runs,
            "changes": changes,
        }
        return self._start(table.name, entry, write)

    def _start(self, name: str, entry: dict, write: Callable) -> Future:
        if name in self.entries:
            raise ValueError(f"{self.job} writes {name} twice")
        self._use(name)
        self.entries[name] = entry
        return self.meanwhile(write)


def _infer_table(name: str, df: DataFrame) -> Table:
    return Table(
        name, ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
    )
