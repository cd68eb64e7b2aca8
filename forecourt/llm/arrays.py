"""NumPy and Arrow helpers for processing record batches inside Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 4 << 20
# Smaller limit for operations whose intermediate arrays are about 30 times the size of the input text.
SLICE_BYTES = 1 << 20

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_INLINE_VIEW_BYTES = 12


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous layout, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size) into one index array."""
    shifts = (starts - sizes.cumsum() + sizes).repeat(sizes)
    return shifts + np.arange(len(shifts))


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the final end index."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive items into slices whose total size is less than `limit` plus one item."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_bounds(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def iter_text_slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of about `limit` bytes, since Spark's own batches can be many times larger."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def map_in_slices(
    func: Callable[..., pa.Array], texts: pa.Array, *columns: pa.Array
) -> pa.Array:
    """Apply `func` to about 1 MiB of text at a time to bound the size of its intermediate arrays."""
    chunks = list(iter_text_slices(texts, SLICE_BYTES)) or [slice(0)]
    results = pa.concat_arrays(
        [func(texts[chunk], *[column[chunk] for column in columns]) for chunk in chunks]
    )
    release_memory()
    return results


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses Python workers across tasks, and their allocators would otherwise retain earlier peak allocations.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `key` so that no group is split, yielding each batch with its group boundaries."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch]) if pending else batch
        bounds = find_run_bounds(*[rows[name].to_numpy() for name in key])
        if len(bounds) > 2:
            yield rows[: bounds[-2]], bounds[:-1]
        pending = [rows[bounds[-2] :]] if len(rows) else []
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets; the inverse of `strings_to_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_binary_views(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Return byte ranges of `data` as Arrow binary views, which share the buffer even when the ranges overlap."""
    # View layout: the size, then either an inlined short string or a 4-byte prefix, buffer index and offset.
    views = np.zeros((len(starts), 4), np.int32)
    views[:, 0] = sizes
    long = np.flatnonzero(sizes > _INLINE_VIEW_BYTES)
    short = np.flatnonzero(sizes <= _INLINE_VIEW_BYTES)
    if len(long):
        views[long, 1] = np.ndarray(len(data) - 3, np.int32, data, strides=(1,))[
            starts[long]
        ]
        views[long, 3] = starts[long]
    views.reshape(-1).view(np.uint8)[concat_ranges(short * 16 + 4, sizes[short])] = (
        data[concat_ranges(starts[short], sizes[short])]
    )
    return pa.Array.from_buffers(
        pa.binary_view(), len(views), [None, pa.py_buffer(views), pa.py_buffer(data)]
    )


def factorize_strings(strings: pa.Array) -> np.ndarray:
    """Encode strings as integer codes, one per distinct value, in order of first appearance."""
    return pc.dictionary_encode(strings).indices.to_numpy().astype(np.int64)


def normalize_whitespace(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return buffers like `strings_to_buffers`, with one space after each word and no other ASCII whitespace."""
    data, offsets = strings_to_buffers(texts)
    data = np.insert(data, offsets[1:], 32)
    offsets = offsets + np.arange(len(offsets))
    data[data - 9 <= 4] = 32
    is_extra_space = data == 32
    is_extra_space[1:] &= data[:-1] == 32
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def find_word_offsets(data: np.ndarray) -> np.ndarray:
    """Return the word offsets in a buffer produced by `normalize_whitespace`."""
    return np.concatenate([[0], np.flatnonzero(data == 32) + 1])


def hash_strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a hash of each string that is deterministic across tasks."""
    encoded = pc.dictionary_encode(buffers_to_strings(data, offsets))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which makes every output bit depend on all input bits."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO_64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash of each sliding window of `window_size` values."""
    steps = _doubling_steps(window_size)
    hashes = values * np.uint64(_GOLDEN_RATIO_64)
    for step, factor in zip(steps, mix64(np.arange(len(steps))) | 1):
        hashes = hashes[:-step] * factor + hashes[step:]
    return hashes


def rolling_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(window_size: int) -> list[int]:
    """Return the shifts that grow a window from one value to `window_size` by repeated doubling."""
    return [
        min(1 << bit, window_size - (1 << bit))
        for bit in range((window_size - 1).bit_length())
    ]
