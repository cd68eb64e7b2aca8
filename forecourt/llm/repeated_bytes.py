"""Exact substring deduplication: use suffix arrays to remove long byte strings that occur more than once."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from forecourt.llm import arrays
from forecourt.llm.buckets import BUCKET_BYTES, remove_windows
from forecourt.llm.frames import NormalizedInput
from forecourt.llm.pieces import Pieces, SlidingWindows
from forecourt.llm.suffix_array import suffix_arrays

# Suffix arrays are built in lockstep and take as many steps as the longest needs, so avoid oversized shards.
_SHARD_BYTES = 4 << 10
_SORT_BATCH_BYTES = 1 << 19


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first, and they may overlap. Matches never cross document
    boundaries. Suffixes are sharded by the minimiser of their first `min_bytes` bytes, so those that share
    that prefix land in the same shard and are adjacent in its suffix array.

    Adds `n_bytes`, `removed_spans` (maximal ranges of UTF-8 offsets, end exclusive), `kept_bytes` and
    `kept_text`, in which partial characters left at span boundaries are replaced with U+FFFD.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged; there is no maximum length.
    Every row is a separate document, even if its id is null or duplicated, so duplicate rows match each other
    and both lose their text. Empty input returns no rows.
    """
    normalized = NormalizedInput(documents)
    windows = SlidingWindows(min_bytes, of_words=False)
    df = normalized.keyed(id_column, text_column)
    df = remove_windows(
        df,
        normalized.text(text_column),
        windows,
        partial(_find_repeated_spans, windows),
        bucket_bytes,
    )
    return normalized.with_results(
        df,
        n_bytes=col("removal.units"),
        removed_spans=col("removal.spans"),
        kept_bytes=col("removal.kept"),
        kept_text=make_valid_utf8(col("removal.kept").cast("string")),
    )


def _find_repeated_spans(
    windows: SlidingWindows, pieces: Pieces
) -> Iterator[np.ndarray]:
    """Yield headers for the repeated spans in a bucket. A shard holds the distinct pieces that share a key."""
    piece_batches = []
    for next_span in [*windows.spans[1:], None]:
        pieces, duplicate_headers = pieces.in_company().folded()
        yield duplicate_headers
        needs_split = (pieces.key_totals(pieces.heads["size"]) > _SHARD_BYTES) & (
            next_span is not None
        )
        piece_batches.append(pieces[~needs_split])
        if not needs_split.any():
            break
        pieces = windows.cut(pieces[needs_split], next_span)

    pieces = Pieces.joined(piece_batches)
    pieces = pieces[
        np.lexsort([pieces.heads["key"], pieces.key_totals(pieces.heads["size"])])
    ]
    shard_bounds = arrays.find_run_bounds(pieces.heads["key"])
    for batch in arrays.slice_by_size(
        np.diff(arrays.sizes_to_offsets(pieces.heads["size"])[shard_bounds]),
        _SORT_BATCH_BYTES,
    ):
        yield _find_repeats_in_shards(
            pieces[shard_bounds[batch.start] : shard_bounds[batch.stop]], windows.length
        )


def _find_repeats_in_shards(pieces: Pieces, length: int) -> np.ndarray:
    data, offsets = pieces.packed()
    suffixes = suffix_arrays(data, offsets[arrays.find_run_bounds(pieces.heads["key"])])
    piece_indices = np.arange(len(pieces)).repeat(pieces.heads["size"])
    suffixes = suffixes[suffixes + length <= offsets[1:][piece_indices[suffixes]]]

    prefixes = sliding_window_view(data, length)
    is_duplicate = pieces.heads["copied"][piece_indices[suffixes]]
    for batch in arrays.slice_by_size(
        np.full(len(suffixes), length), arrays.BATCH_BYTES
    ):
        sorted_prefixes = prefixes[suffixes[batch.start : batch.stop + 1]]
        match_indices = batch.start + np.flatnonzero(
            (sorted_prefixes[1:] == sorted_prefixes[:-1]).all(axis=1)
        )
        is_duplicate[match_indices] = is_duplicate[match_indices + 1] = True

    starts = np.sort(suffixes[is_duplicate])
    return pieces.stretches(
        piece_indices[starts], starts - offsets[piece_indices[starts]], length
    )
