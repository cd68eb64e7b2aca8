"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from forecourt.storage.files import FileSystem

_scratch_folders: dict[str, str] = {}
_lock = threading.Lock()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    app_id = spark.conf.get("spark.app.id")
    with _lock:
        if app_id not in _scratch_folders:
            scratch_dir = f"{_scratch_root(spark)}/forecourt-{uuid.uuid4().hex}"
            fs = FileSystem(spark, scratch_dir)
            fs.make_folder(scratch_dir)
            fs.remove_at_exit(scratch_dir)
            _scratch_folders[app_id] = scratch_dir
    return f"{_scratch_folders[app_id]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and freezing non-deterministic values."""
    path = path or scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
