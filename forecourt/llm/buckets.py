"""Find and remove duplicate windows, using a single shuffle to co-locate equal windows in one bucket.

Tasks split their documents into pieces (see :mod:`forecourt.llm.pieces`) and serialize each bucket's pieces
as one compressed payload. The number of buckets is chosen to keep each at a few megabytes.

Two measures prevent skew when a large part of the corpus shares a passage. First, pieces are deduplicated
before the shuffle, so only one copy per batch reaches the passage's bucket. Second, hot keys (minimizers
with many distinct pieces) are detected up front, and their windows are redistributed by longer minimizers
and ultimately by their full content. The choice of key affects only partitioning, never the result.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    desc,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from forecourt.llm import arrays
from forecourt.llm.frames import DOCUMENT_KEY, repartition_if_small, stage
from forecourt.llm.pieces import HEADER_DTYPE, Pieces, SlidingWindows
from forecourt.session import shuffle_partitions

BUCKET_BYTES = 16 << 20

# Pieces overlap, so their total size is about this multiple of the document size.
_OVERLAP_FACTOR = 3.3
_HOT_KEY_SAMPLE_HITS = 32
_MAX_HOT_KEYS = 1 << 20

# Takes the pieces of a bucket and yields headers whose `start` and `length` mark the spans to remove.
SpanFinder = Callable[[Pieces], Iterator[np.ndarray]]


def remove_windows(
    df: DataFrame,
    text: Column,
    windows: SlidingWindows,
    find_spans: SpanFinder,
    bucket_bytes: int,
) -> DataFrame:
    """Add a `removal` struct with the text length in `units`, the `kept` bytes and the merged removed `spans`."""
    documents = df.select(*DOCUMENT_KEY, text.alias("text"))
    removal_spans = _find_removal_spans(documents, windows, find_spans, bucket_bytes)
    spans_by_doc = stage(
        removal_spans.groupBy(*DOCUMENT_KEY).agg(collect_set("span").alias("spans"))
    )

    @arrow_udf("units long, kept binary, spans array<struct<start: long, end: long>>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return arrays.map_in_slices(
            lambda *columns: _remove_spans(*columns, windows), texts, spans
        )

    return df.join(spans_by_doc, DOCUMENT_KEY, "left").withColumn(
        "removal", remove_spans_udf(text, "spans")
    )


def _find_removal_spans(
    documents: DataFrame,
    windows: SlidingWindows,
    find_spans: SpanFinder,
    bucket_bytes: int,
) -> DataFrame:
    """Return a (doc, variant, span) row for each span to remove, with the span packed as start * 2^32 + length."""
    spark = documents.sparkSession
    estimated_bytes = _OVERLAP_FACTOR * (
        documents.agg(F.sum(octet_length("text"))).first()[0] or 1
    )
    num_partitions = min(
        shuffle_partitions(spark), math.ceil(32 * estimated_bytes / bucket_bytes)
    )
    num_buckets = num_partitions * math.ceil(
        estimated_bytes / num_partitions / bucket_bytes
    )
    hot_keys = spark.sparkContext.broadcast(
        find_hot_keys(
            documents, windows, max(estimated_bytes / num_buckets, bucket_bytes / 32)
        )
    )

    def map_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _iter_document_batches(batches, windows):
            yield _serialize_pieces(
                prepare_shuffle_pieces(pieces, windows, hot_keys.value), num_buckets
            )

    def reduce_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"], batch["pieces"], batch["parcel"])
        )
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            pieces = _deserialize_pieces(bucket_rows)
            is_duplicate = pieces.heads["size"] == 0
            headers = np.concatenate(
                [pieces[is_duplicate].heads, *find_spans(pieces[~is_duplicate])]
            )
            spans = headers["start"].astype(np.int64) << 32 | headers["length"]
            yield pa.record_batch(
                {"doc": headers["doc"], "variant": headers["variant"], "span": spans}
            )

    return (
        repartition_if_small(documents)
        .mapInArrow(map_to_buckets, "bucket int, pieces int, parcel binary")
        .repartitionById(num_partitions, col("bucket") % num_partitions)
        .sortWithinPartitions("bucket")
        .mapInArrow(reduce_buckets, "doc long, variant int, span long")
    )


def find_hot_keys(
    documents: DataFrame, windows: SlidingWindows, limit: float
) -> np.ndarray:
    """Return the sorted keys whose distinct pieces are estimated to exceed `limit` bytes, up to 8 MiB of keys."""
    piece_bytes = 1.5 * windows.length * (6 if windows.of_words else 1)
    sample_fraction = _HOT_KEY_SAMPLE_HITS * piece_bytes / limit
    sample = documents.where(
        pmod(xxhash64("doc"), lit(1 << 30)) < sample_fraction * (1 << 30)
    )

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for document_batch in _iter_document_batches(batches, windows):
            for span in windows.spans[:-1]:
                pieces = windows.cut(document_batch, span)
                for chunk in arrays.slice_by_size(
                    pieces.heads["size"], arrays.BATCH_BYTES
                ):
                    content_hashes = arrays.hash_strings(*pieces[chunk].packed()).view(
                        np.int64
                    )
                    yield pa.record_batch(
                        {"key": pieces.heads["key"][chunk], "content": content_hashes}
                    )

    counts = (
        sample.mapInArrow(hash_pieces, "key long, content long")
        .distinct()
        .groupBy("key")
        .count()
    )
    frequent_keys = counts.where(
        col("count") >= _HOT_KEY_SAMPLE_HITS / max(1.0, sample_fraction)
    )
    top_keys = frequent_keys.orderBy(desc("count"), "key").limit(_MAX_HOT_KEYS)
    return np.sort(
        np.array([row.key for row in top_keys.select("key").collect()], np.int64)
    )


def prepare_shuffle_pieces(
    pieces: Pieces, windows: SlidingWindows, hot_keys: np.ndarray
) -> Pieces:
    """Split a document batch into pieces to shuffle. Later duplicates keep only a header and can go to any bucket."""
    parts = []
    for span in windows.spans:
        pieces, duplicates = windows.cut(pieces, span).folded()
        duplicates["size"] = 0
        duplicates["key"] = arrays.mix64(
            duplicates["doc"] ^ duplicates["variant"]
        ).view(np.int64)
        keys = pieces.heads["key"]
        needs_split = (
            np.searchsorted(hot_keys, keys, "right") > np.searchsorted(hot_keys, keys)
        ) & (span < windows.length)
        parts += [pieces[~needs_split], Pieces.end_to_end(duplicates, pieces.data)]
        pieces = pieces[needs_split]
    return Pieces.joined(parts)


def _iter_document_batches(
    batches: Iterator[pa.RecordBatch], windows: SlidingWindows
) -> Iterator[Pieces]:
    return (
        windows.documents(batch[chunk])
        for batch in batches
        for chunk in arrays.iter_text_slices(batch["text"])
    )


def _serialize_pieces(pieces: Pieces, num_buckets: int) -> pa.RecordBatch:
    """Serialize pieces into one row per bucket, holding the compressed headers followed by the compressed data."""
    bucket_ids = pieces.heads["key"] % num_buckets
    order = np.argsort(bucket_ids, kind="stable")
    pieces = pieces[order]
    bucket_ids = bucket_ids[order]
    bounds, (data, offsets) = arrays.find_run_bounds(bucket_ids), pieces.packed()
    header_bytes = pieces.heads.view(np.uint8).reshape(-1, HEADER_DTYPE.itemsize)
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(header_bytes[start:end].T.tobytes())
        + compress(data[offsets[start] : offsets[end]])
        for start, end in pairwise(bounds.tolist())
    ]
    columns = {
        "bucket": bucket_ids[bounds[:-1]].astype(np.int32),
        "pieces": np.diff(bounds).astype(np.int32),
    }
    return pa.record_batch(columns | {"parcel": pa.array(payloads, pa.binary())})


def _deserialize_pieces(
    bucket_rows: Iterator[tuple[pa.Scalar, pa.Scalar, pa.Scalar]],
) -> Pieces:
    headers = bytearray()
    data = bytearray()
    decompressor = zstandard.ZstdDecompressor()
    for _, count, payload in bucket_rows:
        content = decompressor.stream_reader(
            payload.as_buffer(), read_across_frames=True
        ).readall()
        header_bytes = np.frombuffer(
            content, np.uint8, count.as_py() * HEADER_DTYPE.itemsize
        )
        headers += header_bytes.reshape(HEADER_DTYPE.itemsize, -1).T.tobytes()
        data += memoryview(content)[len(header_bytes) :]
    return Pieces.end_to_end(
        np.frombuffer(headers, HEADER_DTYPE), np.frombuffer(data, np.uint8)
    )


def _remove_spans(
    texts: pa.Array, spans: pa.Array, windows: SlidingWindows
) -> pa.Array:
    data, offsets = windows.encode(texts)
    word_offsets = arrays.find_word_offsets(data) if windows.of_words else None
    unit_offsets = (
        np.searchsorted(word_offsets, offsets) if windows.of_words else offsets
    )

    # Leave a one-unit gap between texts so that spans from different texts don't merge.
    row_ids = np.arange(len(texts)).repeat(
        spans.value_lengths().fill_null(0).to_numpy()
    )
    packed = np.sort(
        spans.flatten().to_numpy() + ((unit_offsets[row_ids] + row_ids) << 32)
    )
    starts = packed >> 32
    max_ends = np.maximum.accumulate(starts + (packed & 0xFFFFFFFF))
    is_boundary = np.ones(len(row_ids) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    row_ids = row_ids[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]] - row_ids
    ends = max_ends[is_boundary[1:]] - row_ids
    merged_spans = pa.StructArray.from_arrays(
        [starts - unit_offsets[row_ids], ends - unit_offsets[row_ids]], ["start", "end"]
    )
    span_offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))

    if windows.of_words:
        starts = word_offsets[starts]
        ends = word_offsets[ends]
    segment_sizes = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = (np.arange(len(segment_sizes)) % 2 == 0).repeat(segment_sizes)
    cleaned = arrays.buffers_to_strings(
        data[keep_mask], offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets]
    )
    fields = [
        pa.array(np.diff(unit_offsets)),
        cleaned.cast(pa.binary()),
        pa.ListArray.from_arrays(span_offsets, merged_spans),
    ]
    return pa.StructArray.from_arrays(fields, ["units", "kept", "spans"])
