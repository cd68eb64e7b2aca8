"""Streaming extraction of support alerts from service logs."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.monitoring.logs import extract_support_alerts
from forecourt.storage.warehouse import Warehouse
from forecourt.streaming.runner import IngestConfig


def support_alert_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    ingest_config: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Write each alert in the service logs to the support outbox, split into title and content.

    The query is stateless and has a single output, so Spark's file sink is enough for exactly-once delivery.
    """
    warehouse = Warehouse(spark, target)
    outbox_path = f"{warehouse.root}/support_outbox"
    alerts = extract_support_alerts(ingest_config.read(spark, source, "service_logs"))
    ingest_config.run(
        alerts.writeStream.format("parquet").option("path", outbox_path),
        warehouse,
        "support_alert_stream",
    )
    return spark.read.schema(alerts.schema).parquet(outbox_path)
