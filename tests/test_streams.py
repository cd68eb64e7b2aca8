"""Test that file-source streams are unaffected by micro-batch boundaries, duplicate deliveries and restarts."""

import os
import random
from dataclasses import replace

import pytest

from forecourt import jobs
from forecourt.streaming.runner import IngestConfig
from tests.models import expected_rows
from tests.models.basics import tables
from tests.support import assert_same_rows, parse_utc, write_table

STREAM_SOURCE_TABLES = {
    "repair_order_stream_load": "ro_lines",
    "load_change_event_stream": "ro_lines",
    "sale_change_event_stream": "deal_records",
    "appointment_change_event_stream": "appointment_messages",
    "appointment_stream_load": "appointment_messages",
    "inventory_stream_load": "inventory_rows",
    "lead_stream_dedupe": "lead_records",
    "activity_event_stream": "lead_changes",
    "consumer_stream_dead_letters": "consumer_rows",
    "support_alert_stream": "service_logs",
}


class StreamSourceWriter:
    """Write a raw table's rows to files by landing time, with increasing modification times to preserve file order."""

    def __init__(self, folder, source, table):
        self.folder = folder / "in box"
        self.table = table
        self.files = 0
        self.rows = [vars(row) for row in getattr(tables(source), table)]
        self.intake = IngestConfig(str(self.folder), files_per_batch=1)

    def deliver(self, start, end):
        self.put(
            [
                row
                for row in self.rows
                if parse_utc(start)
                <= (row.get("landed_at") or row["logged_at"])
                < parse_utc(end)
            ]
        )

    def put(self, rows):
        self.files += 1
        write_table(path := self.folder / f"{self.files}.parquet", self.table, rows)
        os.utime(path, (1_700_000_000 + self.files,) * 2)


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_stream_matches_model_after_restart_and_redelivery(
    spark, damaged_whole_files, tmp_path, side_by_side, job
):
    source = damaged_whole_files

    def check_stream(job):
        writer = StreamSourceWriter(tmp_path / job, source, STREAM_SOURCE_TABLES[job])
        run_stream = getattr(jobs, job)
        target = str(tmp_path / job / "warehouse")
        writer.deliver("2025-01-01", "2025-02-20")
        run_stream(spark, source, target, writer.intake)
        writer.deliver("2025-02-20", "2025-03-10")
        writer.deliver(
            "2025-03-10" if job == "support_alert_stream" else "2025-02-10",
            "2026-01-01",
        )
        assert_same_rows(
            run_stream(spark, source, target, writer.intake), expected_rows(job, source)
        )

    side_by_side(check_stream)
