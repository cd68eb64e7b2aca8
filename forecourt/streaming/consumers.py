"""Streaming ingestion and validation of consumer rows."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.cdp.consumers import validate_consumer_rows
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import read_links
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.streaming.runner import IngestConfig, StreamJob

ACCEPTED_ROWS = Table("accepted_consumer_rows", SCHEMAS["consumer_rows"])
DEAD_LETTERS = Table(
    "consumer_dead_letters", f"{SCHEMAS['consumer_rows']}, reasons array<string>"
)


def consumer_stream_dead_letters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    ingest_config: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Validate consumer rows on arrival, routing invalid rows to a dead-letter table without blocking valid ones.

    Uses the same rules as `consumer_load`. Dead letters retain the full row and all failure reasons.
    Maintains `accepted_consumer_rows` and `consumer_dead_letters`, and returns the dead letters.
    """
    links = read_links(spark, source)

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        validated_df = validate_consumer_rows(
            run.unseen(batch_df, "file_id", "line_no"), links
        )
        run.append(ACCEPTED_ROWS, validated_df.where("size(reasons) = 0"))
        run.append(DEAD_LETTERS, validated_df.where("size(reasons) > 0"))

    job = StreamJob("consumer_stream", "consumer_rows", process_batch, in_order=False)
    dead_letters = job.run(spark, source, target, ingest_config).read(DEAD_LETTERS)
    return dead_letters.select(
        "file_id", "line_no", "dealer_code", "customer_id", "reasons"
    )
