"""Split texts into pieces so that identical windows end up in pieces with the same partition key.

A window is a fixed number of units, either bytes or words. Its minimiser is the minimum hash over the
shorter spans within it, so it depends only on the window's content. Consecutive windows usually share
a minimiser, and each such run becomes one piece, also known as a super-k-mer. Hashes only determine
which pieces are grouped together; windows are always tested for equality by comparing their bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forecourt.llm import arrays

# `start` and `length` are in units; `size` is in bytes. `copied` marks a piece that represents several duplicates.
# `recurs` marks a piece whose minimiser occurs in it more than once; otherwise its own windows can't match each other.
HEADER_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("size", "<i4"),
        ("copied", "?"),
        ("recurs", "?"),
        ("key", "<i8"),
    ]
)

_MAX_WINDOWS_PER_PIECE = 1024
_CACHE_CHUNK_UNITS = 1 << 15


@dataclass(frozen=True)
class Pieces:
    """A batch of document spans, with their headers in `heads` and their byte offsets into `data` in `begins`."""

    heads: np.ndarray
    data: np.ndarray
    begins: np.ndarray

    @classmethod
    def end_to_end(cls, headers: np.ndarray, data: np.ndarray) -> "Pieces":
        return cls(headers, data, arrays.sizes_to_offsets(headers["size"])[:-1])

    @classmethod
    def joined(cls, batches: Sequence["Pieces"]) -> "Pieces":
        headers = [batch.heads for batch in batches]
        data = [batch.packed()[0] for batch in batches]
        return cls.end_to_end(np.concatenate(headers), np.concatenate(data))

    def __len__(self) -> int:
        return len(self.heads)

    def __getitem__(self, selection: np.ndarray | slice) -> "Pieces":
        indices = np.arange(len(self))[selection]
        return Pieces(self.heads.take(indices), self.data, self.begins[indices])

    def strings(self) -> pa.Array:
        return arrays.make_binary_views(self.data, self.begins, self.heads["size"])

    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces' bytes as a contiguous buffer, along with their offsets."""
        return arrays.strings_to_buffers(self.strings())

    def key_totals(self, values: np.ndarray) -> np.ndarray:
        """Return, for each piece, the sum of `values` over all pieces with the same key."""
        key_codes = arrays.factorize_strings(pa.array(self.heads["key"]))
        return np.bincount(key_codes, values)[key_codes]

    def in_company(self) -> "Pieces":
        """Filter out pieces whose minimiser occurs only once, since none of their windows can be duplicates."""
        return self[
            self.key_totals(1.0 + (self.heads["copied"] | self.heads["recurs"])) > 1
        ]

    def folded(self) -> tuple["Pieces", np.ndarray]:
        """Deduplicate pieces, returning the first occurrences in corpus order and the headers of later duplicates."""
        sort_fields = ["doc", "variant", "start"]
        sorted_pieces = self[
            np.lexsort([self.heads[name] for name in reversed(sort_fields)])
        ]
        codes = arrays.factorize_strings(sorted_pieces.strings())
        unique_pieces = sorted_pieces[
            arrays.find_run_bounds(np.maximum.accumulate(codes))[:-1]
        ]
        unique_pieces.heads["copied"] |= np.bincount(codes) > 1
        is_duplicate = np.any(
            [
                sorted_pieces.heads[name] != unique_pieces.heads[name][codes]
                for name in sort_fields
            ],
            axis=0,
        )
        return unique_pieces, sorted_pieces[is_duplicate].heads

    def stretches(
        self, piece_indices: np.ndarray, window_offsets: np.ndarray, length: int
    ) -> np.ndarray:
        """Return one header per run of consecutive windows. Windows must be sorted by piece index and offset."""
        run_bounds = arrays.find_run_bounds(
            piece_indices, window_offsets - np.arange(len(window_offsets))
        )
        headers = self.heads.take(piece_indices[run_bounds[:-1]])
        headers["start"] += window_offsets[run_bounds[:-1]]
        headers["length"] = np.diff(run_bounds) + length - 1
        return headers


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of `length` words or bytes."""

    length: int
    of_words: bool

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("a window must have a length of at least 1")

    @property
    def spans(self) -> list[int]:
        """Minimiser span lengths, default first. Longer spans split a hot key at the cost of more pieces."""
        fractions = (0.25 if self.of_words else 0.16, 0.64, 0.9, 1)
        return sorted({max(1, round(fraction * self.length)) for fraction in fractions})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a byte buffer and offsets, such that equal sequences of units have equal bytes."""
        return (
            arrays.normalize_whitespace(texts)
            if self.of_words
            else arrays.strings_to_buffers(texts)
        )

    def documents(self, batch: pa.RecordBatch) -> Pieces:
        """Convert each (doc, variant, text) row to a single piece, ready to be split by `cut`."""
        data, offsets = self.encode(batch["text"])
        headers = np.zeros(len(batch), HEADER_DTYPE)
        headers["doc"], headers["variant"], headers["size"] = (
            batch["doc"],
            batch["variant"],
            np.diff(offsets),
        )
        return Pieces.end_to_end(headers, data)

    def cut(self, pieces: Pieces, span: int) -> Pieces:
        """Split pieces into runs of consecutive windows that share a minimiser of `span` units."""
        data, offsets = pieces.packed()
        if self.of_words:
            word_offsets = arrays.find_word_offsets(data)
            units = arrays.hash_strings(data, word_offsets)
            offsets = np.searchsorted(word_offsets, offsets)
        else:
            units = data
        if len(units) < self.length:
            return pieces[:0]

        run_starts, keys, recurs = self._minimiser_runs(units, span)
        window_ends = np.maximum(offsets[:-1], offsets[1:] - self.length + 1)
        split_points = np.sort(np.concatenate([run_starts, offsets, window_ends]))
        piece_counts = -(-np.diff(split_points) // _MAX_WINDOWS_PER_PIECE)
        starts = split_points[:-1].repeat(
            piece_counts
        ) + _MAX_WINDOWS_PER_PIECE * arrays.concat_ranges(0, piece_counts)
        ends = np.append(starts[1:], len(units)) + self.length - 1
        parent_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < window_ends[parent_indices]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        parent_indices = parent_indices[in_bounds]

        headers = pieces.heads.take(parent_indices)
        run_indices = np.searchsorted(run_starts, starts, "right") - 1
        headers["start"] += starts - offsets[parent_indices]
        headers["length"], headers["key"], headers["recurs"] = (
            ends - starts,
            keys[run_indices],
            recurs[run_indices],
        )
        if self.of_words:
            starts = word_offsets[starts]
            ends = word_offsets[ends]
        headers["size"] = ends - starts
        return Pieces(headers, data, starts)

    def _minimiser_runs(
        self, units: np.ndarray, span: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, key and `recurs` flag of each run of windows that share a minimiser."""
        chunk_runs = []
        for offset in range(0, len(units) - self.length + 1, _CACHE_CHUNK_UNITS):
            hashes = arrays.rolling_hashes(
                units[offset : offset + _CACHE_CHUNK_UNITS + self.length - 1], span
            )
            minima = arrays.rolling_minima(hashes, self.length - span + 1)
            run_starts = arrays.find_run_bounds(minima)[:-1]
            # A minimiser recurs if it slides out of a window that isn't the last of its run.
            has_repeat = hashes[: len(minima)] == minima
            has_repeat[run_starts - 1] = False
            chunk_runs.append(
                (
                    offset + run_starts,
                    minima[run_starts],
                    np.logical_or.reduceat(has_repeat, run_starts),
                )
            )
        run_starts, minima, recurs = map(np.concatenate, zip(*chunk_runs))
        return run_starts, arrays.mix64(minima + np.uint64(span)).view(np.int64), recurs
