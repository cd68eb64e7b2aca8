"""SparkSession defaults and library configuration."""

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.forecourt.rowsPerTask"
LARGE_TABLE_BYTES = "spark.forecourt.largeTableBytes"
CONTINUED_DELIVERIES = "spark.forecourt.continuedDeliveries"

# These settings don't affect results, so jobs can also run on an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs run many small queries, so reduce per-query overhead: call-site capture, plan strings and codegen.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("forecourt").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. They are valid JSON, but Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count threshold at which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "50000"))


def large_table_bytes(spark: SparkSession) -> int:
    """Return the size threshold at which a stored table's keys are scanned before its other columns are read."""
    return int(spark.conf.get(LARGE_TABLE_BYTES, str(1 << 30)))


def should_quarantine_continued_deliveries(spark: SparkSession) -> bool:
    """Return whether to 'quarantine' late-arriving rows of an earlier delivery rather than 'fail' the run."""
    return spark.conf.get(CONTINUED_DELIVERIES, "fail") == "quarantine"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
