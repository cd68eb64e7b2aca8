"""Split files into batches limited by row count or chunks limited by byte size."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, lit

from forecourt.functions import lists
from forecourt.functions.delimited import COMMA, CRLF
from forecourt.operators.ordered import with_row_numbers


def assign_batch_numbers(
    df: DataFrame, key: Sequence[str], order: Sequence[str], batch_size: int
) -> DataFrame:
    """Add a 0-based `batch_no` within each key. Only the last batch may have fewer than `batch_size` rows."""
    if batch_size < 1:
        raise ValueError("a batch holds at least one row")
    numbered = with_row_numbers(df, key, order)
    return numbered.select(
        *df.columns, expr(f"int((row_no - 1) DIV {batch_size:d})").alias("batch_no")
    )


def render_batch_files(
    lines: DataFrame, columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Render each batch of lines as CSV in a `text` column. Each batch is assumed to fit in one task."""
    csv_rows = lists.collect_in_order(COMMA.line(*columns), "line_no")
    text = concat_ws(CRLF, lit(",".join(columns)), csv_rows)
    return (
        lines.groupBy(*group_by, "file_id", "batch_no")
        .agg(text.alias("text"))
        .select(*group_by, "text")
    )


def get_batch_ranges(lines: DataFrame) -> DataFrame:
    """Return the `first_line`, `last_line` and `row_count` of each batch in each file."""
    return lines.groupBy("file_id", "batch_no").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        count("*").cast("int").alias("row_count"),
    )


def assign_chunk_numbers(items: DataFrame) -> DataFrame:
    """Add a 1-based `chunk_no` to items that have a `file_id`, a `place` (position in the file) and a `size`.

    Items are packed greedily, in order, up to the file's chunk capacity (`room`), with at least one per chunk.
    Each boundary depends on the previous one, so a file's item sizes stream through a single task, with a
    binary search per chunk. The item texts do not pass through that task.
    """

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_id = chunk_no = remaining = None
        for batch in batches:
            file_ids, sizes, capacities = (
                batch[name].to_numpy() for name in ("file_id", "size", "room")
            )
            end_offsets = sizes.cumsum()
            chunk_nos = np.empty(len(batch), np.int32)
            start = 0
            while start < len(batch):
                if file_ids[start] != file_id or sizes[start] > remaining:
                    chunk_no = chunk_no + 1 if file_ids[start] == file_id else 1
                    file_id = file_ids[start]
                    remaining = max(capacities[start], sizes[start])
                limit = end_offsets[start] - sizes[start] + remaining
                end = min(
                    np.searchsorted(end_offsets, limit, "right"),
                    np.searchsorted(file_ids, file_id, "right"),
                )
                chunk_nos[start:end], remaining, start = (
                    chunk_no,
                    limit - end_offsets[end - 1],
                    end,
                )
            yield batch.select(["file_id", "place"]).append_column(
                "chunk_no", pa.array(chunk_nos)
            )

    sizes = items.select("file_id", "place", "size", "room").repartition("file_id")
    chunks = sizes.sortWithinPartitions("file_id", "place").mapInArrow(
        pack_chunks, "file_id long, place int, chunk_no int"
    )
    return items.join(chunks, ["file_id", "place"])
