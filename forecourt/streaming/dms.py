"""Streaming loads for dealer management system (DMS) data."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions import lists
from forecourt.plans.dms import appointments
from forecourt.plans.dms.appointments import APPOINTMENT_KEY, APPOINTMENTS
from forecourt.plans.dms.op_codes import (
    apply_order_op_codes,
    collect_codes_by_key,
    read_stored_order_codes,
)
from forecourt.plans.dms.repair_orders import (
    ORDER_KEY,
    REPAIR_ORDERS,
    apply_order_lines,
)
from forecourt.sources.landing import MESSAGE_ORDER
from forecourt.sources.tables import read_links
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.streaming.runner import IngestConfig, StreamJob

MESSAGE_COUNTS = Table("appointment_message_counts", appointments.COUNT_SCHEMA)


def repair_order_stream_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    ingest_config: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Incrementally update the repair order and operation code tables as files arrive.

    Each micro-batch uses the same logic and tables as `repair_order_load` and `repair_order_op_code_load`,
    so batch and streaming runs can alternate. Returns the orders with their operation codes.
    """
    links = read_links(spark, source, target)

    def process_batch(run: Run, lines: DataFrame) -> None:
        run.meanwhile(lambda: apply_order_op_codes(run, lines, links))
        apply_order_lines(run, lines, links)

    warehouse = StreamJob(
        "repair_order_load", "ro_lines", process_batch, whole="file_id"
    ).run(spark, source, target, ingest_config)
    op_codes = collect_codes_by_key(
        read_stored_order_codes(warehouse), ORDER_KEY, "op_code", "op_codes"
    )
    return (
        warehouse.read(REPAIR_ORDERS)
        .join(op_codes, list(ORDER_KEY), "left")
        .select(
            *ORDER_KEY,
            "open_date",
            "close_date",
            "advisor",
            "total_amount",
            "last_file_id",
            lists.null_to_empty_array("op_codes").alias("op_codes"),
        )
    )


def appointment_stream_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    ingest_config: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Incrementally update the appointment table and count stale, late-arriving messages.

    Each micro-batch uses the same logic and tables as `appointment_load`. There is no watermark,
    because a message of any age can still be the latest version of its appointment.
    """
    links = read_links(spark, source, target)

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        messages = run.unseen(batch_df, "message_id")
        appointments.apply_appointments(run, messages, links)
        version_timestamps = appointments.build_appointment_versions(
            messages, links
        ).select(*APPOINTMENT_KEY, *MESSAGE_ORDER, "updated_at")
        counts = appointments.count_versions(
            run.read(APPOINTMENTS),
            run.stage(version_timestamps.distinct()),
            MESSAGE_ORDER,
        )
        run.append(MESSAGE_COUNTS, counts)

    warehouse = StreamJob(
        "appointment_load", "appointment_messages", process_batch
    ).run(spark, source, target, ingest_config)
    current_appointments = warehouse.read(APPOINTMENTS).select(
        *APPOINTMENT_KEY, "message_id", "updated_at", "slot_date", "slot_time"
    )
    return appointments.with_counts(
        current_appointments, warehouse.read(MESSAGE_COUNTS)
    )
