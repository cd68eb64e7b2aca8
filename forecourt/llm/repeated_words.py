"""Deduplicate word sequences across the corpus by counting windows in super-k-mer buckets."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from forecourt.llm import arrays
from forecourt.llm.buckets import BUCKET_BYTES, remove_windows
from forecourt.llm.frames import NormalizedInput
from forecourt.llm.pieces import Pieces, SlidingWindows


def remove_repeated_words(
    documents: DataFrame,
    window_words: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that also occurs earlier in the corpus.

    Occurrences are ordered by id, then by position in the document, so a passage's first occurrence is
    kept. Words are split on ASCII whitespace and compared exactly. Consecutive windows that share a
    minimiser are shuffled to its bucket as one string, and each bucket's windows are sorted by their bytes.

    Adds `n_words`, `removed_spans` (maximal ranges of word positions, end exclusive) and `kept_text`, the
    remaining words joined by single spaces.

    Null text is treated as empty, and text shorter than a window keeps all its words; there is no maximum
    length. Null ids sort first, and different texts with the same id are ordered by hash. Duplicate rows
    don't count as repeats of each other, so they get the same result. Empty input returns no rows.
    """
    normalized = NormalizedInput(documents)
    windows = SlidingWindows(window_words, of_words=True)
    df = normalized.keyed(id_column, text_column)
    df = remove_windows(
        df,
        normalized.text(text_column),
        windows,
        partial(_find_repeated_spans, window_words),
        bucket_bytes,
    )
    return normalized.with_results(
        df,
        n_words=col("removal.units"),
        removed_spans=col("removal.spans"),
        kept_text=rtrim(col("removal.kept").cast("string")),
    )


def _find_repeated_spans(length: int, pieces: Pieces) -> Iterator[np.ndarray]:
    """Yield headers for the spans in a bucket that also occur earlier in the corpus."""
    pieces, duplicate_headers = pieces.in_company().folded()
    yield duplicate_headers
    # Materialized windows are many times larger than their pieces, so sort a subset of the keys at a time.
    num_batches = 1 + int(pieces.heads["size"].sum()) * length // (
        16 * arrays.BATCH_BYTES
    )
    batch_ids = arrays.mix64(pieces.heads["key"]) % num_batches
    for batch_id in range(num_batches):
        yield _find_duplicate_windows(pieces[batch_ids == batch_id], length)


def _find_duplicate_windows(pieces: Pieces, length: int) -> np.ndarray:
    """Return span headers for all but the first occurrence of each window. `pieces` must be in corpus order."""
    data, offsets = pieces.packed()
    word_offsets = arrays.find_word_offsets(data)
    window_counts = pieces.heads["length"] - length + 1
    piece_indices = np.arange(len(pieces)).repeat(window_counts)
    window_offsets = arrays.concat_ranges(0, window_counts)
    starts = np.searchsorted(word_offsets, offsets)[piece_indices] + window_offsets
    windows = arrays.make_binary_views(
        data, word_offsets[starts], word_offsets[starts + length] - word_offsets[starts]
    )
    ranks = (
        pc.rank(windows.cast(pa.large_binary()), tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
    )

    doc_bounds = arrays.find_run_bounds(pieces.heads["doc"], pieces.heads["variant"])
    positions = (
        doc_bounds[:-1].repeat(np.diff(doc_bounds)) << 32 | pieces.heads["start"]
    )[piece_indices] + window_offsets
    first_positions = np.full(len(ranks) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first_positions, ranks, positions)
    is_duplicate = positions > first_positions[ranks]
    return pieces.stretches(
        piece_indices[is_duplicate], window_offsets[is_duplicate], length
    )
