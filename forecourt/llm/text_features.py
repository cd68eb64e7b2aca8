"""Language-agnostic features for the quality ranker: character, word, line and repetition statistics."""

import numpy as np
import pyarrow as pa
import zstandard

from forecourt.llm import arrays

# Bytes are counted by class: one per ASCII symbol, one per range below, and one for all remaining bytes.
_SYMBOL_BYTES = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~ \t\n"
_BYTE_RANGES = [
    (b"a", b"z"),
    (b"A", b"Z"),
    (b"0", b"9"),
    (b"\x80", b"\xbf"),
    (b"\xc0", b"\xdf"),
    (b"\xe0", b"\xff"),
]
_NUM_BYTE_CLASSES = len(_SYMBOL_BYTES) + len(_BYTE_RANGES) + 1
_MAX_WORD_LENGTH = 20
_NGRAM_SIZES = (1, 2, 3, 5, 10)
_WORD_BUCKETS = 128


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature vector for each full text. Frequencies are square-rooted to give small values more weight."""
    data, offsets = arrays.strings_to_buffers(texts)
    sizes = np.diff(offsets)
    class_counts = _histograms(
        np.arange(len(texts)).repeat(sizes),
        _build_byte_class_table()[data],
        len(texts),
        _NUM_BYTE_CLASSES,
    )
    line_counts = class_counts[:, _SYMBOL_BYTES.index(b"\n")] + 1
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = np.array(
        [
            len(compress(data[start : start + size]))
            for start, size in zip(offsets.tolist(), sizes.tolist())
        ]
    )

    data, offsets = arrays.normalize_whitespace(texts)
    word_offsets = arrays.find_word_offsets(data)
    word_hashes = arrays.hash_strings(data, word_offsets)
    word_counts = np.diff(np.searchsorted(word_offsets, offsets))
    text_indices = np.arange(len(texts)).repeat(word_counts)
    repeat_text_indices = text_indices[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ]
    word_features = [
        _histograms(
            text_indices,
            np.minimum(np.diff(word_offsets) - 2, _MAX_WORD_LENGTH - 1),
            len(texts),
            _MAX_WORD_LENGTH,
        ),
        _histograms(
            text_indices,
            (word_hashes % _WORD_BUCKETS).view(np.int64),
            len(texts),
            _WORD_BUCKETS,
        ),
        np.bincount(repeat_text_indices, minlength=len(texts)),
        *[
            _count_repeated_ngrams(text_indices, word_hashes, len(texts), n)
            for n in _NGRAM_SIZES
        ],
    ]
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(sizes, 1)[:, None]),
            np.sqrt(
                np.column_stack(word_features) / np.maximum(word_counts, 1)[:, None]
            ),
            np.minimum(compressed_sizes / np.maximum(sizes, 1), 1),
            1 / np.sqrt(1 + word_counts),
            np.log1p(
                np.column_stack([word_counts, line_counts, word_counts / line_counts])
            )
            / 10,
        ]
    )


def _build_byte_class_table() -> np.ndarray:
    byte_classes = np.full(256, _NUM_BYTE_CLASSES - 1, np.uint8)
    byte_classes[list(_SYMBOL_BYTES)] = range(len(_SYMBOL_BYTES))
    for class_id, (first, last) in enumerate(_BYTE_RANGES, len(_SYMBOL_BYTES)):
        byte_classes[ord(first) : ord(last) + 1] = class_id
    return byte_classes


def _histograms(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int, num_bins: int
) -> np.ndarray:
    return np.bincount(
        text_indices * num_bins + values, minlength=num_texts * num_bins
    ).reshape(num_texts, num_bins)


def _count_repeated_ngrams(
    text_indices: np.ndarray, word_hashes: np.ndarray, num_texts: int, n: int
) -> np.ndarray:
    """Count, for each text, the word n-grams that already occurred earlier in that text."""
    ngram_hashes = arrays.rolling_hashes(word_hashes, n)
    in_same_text = text_indices[: len(ngram_hashes)] == text_indices[n - 1 :]
    ngram_hashes = np.sort(
        (text_indices[: len(ngram_hashes)] << 40 | (ngram_hashes >> 24).view(np.int64))[
            in_same_text
        ]
    )
    return np.bincount(
        ngram_hashes[1:][ngram_hashes[1:] == ngram_hashes[:-1]] >> 40,
        minlength=num_texts,
    )
