"""Stream files into a warehouse, with one commit per batch.

Spark discovers new files by modification time and batches them by file count, regardless of the rows they
contain. A job that depends on arrival order, or needs each delivery in a single batch, therefore runs in two
steps. The stream records new files in the `<job>_arrivals` table. Once it has caught up, their rows are processed
in consecutive slices of landing time, so the result is independent of how the files were split and ordered.
"""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    percentile_approx,
    size,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from forecourt.operators.sizing import estimate_size_bytes
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import table_path
from forecourt.storage.files import FileSystem, read_named_files
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.scratch import scratch_path
from forecourt.storage.warehouse import Warehouse


@dataclass(frozen=True)
class IngestConfig:
    """Input location, trigger interval and batch sizes for a file stream.

    `files_per_batch` caps the files per micro-batch, and `bytes_per_slice` is the target size of a landing-time slice.
    """

    inbox: str | None = None
    every: str | None = None
    files_per_batch: int = 1000
    bytes_per_slice: int = 16 << 30

    def read(self, spark: SparkSession, source: str, table: str) -> DataFrame:
        # Spark can stream a single file only if its path is a glob pattern.
        location = self.inbox or table_path(source, f"{{{table}}}")
        reader = spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(location, recursiveFileLookup=True)

    def run(
        self, writer: DataStreamWriter, warehouse: Warehouse, job_name: str
    ) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_path = f"{warehouse.root}/{job_name}_progress"
        writer.option("checkpointLocation", checkpoint_path).trigger(
            **trigger
        ).start().awaitTermination()

    def pause(self, spark: SparkSession) -> None:
        time.sleep(
            spark.sql(
                f"SELECT unix_millis(timestamp_seconds(0) + INTERVAL {self.every}) / 1000"
            ).first()[0]
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls `apply` on each batch of a raw table.

    A batch is replayed if the stream stops just after the warehouse commit, and partners redeliver files.
    `apply` handles both by deduplicating its rows with `Run.unseen`, which also records late-arriving
    rows. Rows with the same landing time, or the same value in the column named by `whole`, stay in one slice.
    """

    name: str
    table: str
    apply: Callable[[Run, DataFrame], None]
    columns: Sequence[str] = ("*",)
    in_order: bool = True
    whole: str | None = None

    def run(
        self, spark: SparkSession, source: str, target: str | None, config: IngestConfig
    ) -> Warehouse:
        warehouse = Warehouse(spark, target)
        if not self.in_order:
            self._stream(
                warehouse,
                source,
                config,
                lambda run, paths: self._apply(run, self._read(warehouse, paths)),
            )
            return warehouse
        while True:
            self.catch_up(warehouse, source, config)
            if not config.every:
                return warehouse
            config.pause(spark)

    def catch_up(self, warehouse: Warehouse, source: str, config: IngestConfig) -> None:
        """Process the backlog. A long-running stream defers the latest landing time until a poll finds no new files."""
        arrivals = Table(f"{self.name}_arrivals", "file_path string")
        num_batches = self._stream(
            warehouse,
            source,
            replace(config, every=None),
            lambda run, paths: run.append(arrivals, paths.distinct()),
        )
        if (rows := self._read(warehouse, warehouse.read(arrivals))) is None:
            return
        defer_latest = bool(config.every and num_batches)
        bounds = self._cuts(
            rows,
            math.ceil(estimate_size_bytes(rows) / config.bytes_per_slice),
            defer_latest,
        )
        slice_id = size(
            F.filter(
                lit(bounds).cast("array<long>"),
                lambda bound: bound < unix_micros("landed_at"),
            )
        )
        num_ready = len(bounds) + (not defer_latest)
        pending = (
            rows.where(slice_id >= num_ready if defer_latest else lit(False))
            .select("_metadata.file_path")
            .distinct()
        )
        with _iter_slices(
            rows.select(*self.columns, slice_id.alias("slice")), num_ready
        ) as sliced:
            for index in range(num_ready):
                with warehouse.run(self.name) as run:
                    self._apply(
                        run,
                        (
                            sliced.where(col("slice") == index).drop("slice")
                            if bounds
                            else rows
                        ),
                    )
                    if index == num_ready - 1:
                        run.replace(arrivals, pending)

    def _stream(
        self, warehouse: Warehouse, source: str, config: IngestConfig, handler: Callable
    ) -> int:
        """Call `handler` with a run and the `file_path` column of each micro-batch, and return the batch count."""
        num_batches = 0

        def process_batch(paths: DataFrame, _batch_id: int) -> None:
            nonlocal num_batches
            with warehouse.run(self.name) as run:
                handler(run, paths)
            num_batches += 1

        new_files = config.read(warehouse.spark, source, self.table).select(
            "_metadata.file_path"
        )
        config.run(
            new_files.writeStream.foreachBatch(process_batch), warehouse, self.name
        )
        return num_batches

    def _read(self, warehouse: Warehouse, paths: DataFrame) -> DataFrame | None:
        """Re-read the files in batch mode, because a micro-batch DataFrame is opaque to the optimizer."""
        return read_named_files(paths, warehouse.spark, SCHEMAS[self.table])

    def _apply(self, run: Run, rows: DataFrame | None) -> None:
        run.input_outlives_it = False
        if rows is not None:
            self.apply(run, rows.select(*self.columns))

    def _cuts(self, rows: DataFrame, slices: int, defer_latest: bool) -> list[int]:
        """Return the slice boundaries: the landing times, in microseconds, after which a new slice starts."""
        if slices < 2 and not defer_latest:
            return []
        landed_micros = unix_micros("landed_at")
        percentiles = [index / slices for index in range(1, slices)]
        quantiles, latest = rows.agg(
            percentile_approx(landed_micros, [*percentiles, 1.0]), F.max(landed_micros)
        ).first()
        if latest is None:
            return []
        bounds = sorted(
            {bound for bound in quantiles if bound < latest}
            | ({latest - 1} if defer_latest else set())
        )
        if not (self.whole and bounds):
            return bounds
        spans = rows.groupBy(self.whole).agg(
            F.min(landed_micros).alias("start"), F.max(landed_micros).alias("end")
        )
        bounds_in_span = F.filter(
            lit(bounds), lambda bound: (col("start") <= bound) & (bound < col("end"))
        )
        invalid_bounds = {
            bound
            for (bound,) in spans.select(explode(bounds_in_span)).distinct().collect()
        }
        return [bound for bound in bounds if bound not in invalid_bounds]


@contextmanager
def _iter_slices(rows: DataFrame, slices: int) -> Iterator[DataFrame]:
    """Yield a DataFrame to filter by `slice`, staging three or more slices as partitioned Parquet to allow pruning."""
    if slices < 3:
        yield rows
        return
    spark = rows.sparkSession
    path = scratch_path(rows.sparkSession)
    try:
        rows.write.partitionBy("slice").parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        FileSystem(spark, path).remove(path)
