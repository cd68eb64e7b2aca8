"""Tokenize documents and split the token ids into pieces of bounded length."""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
)
from tokenizers import Tokenizer

from forecourt.llm import arrays
from forecourt.llm.frames import NormalizedInput, repartition_if_small

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 2000


class TextEncoder:
    """Encodes texts into a flat array of token ids and the offset of each text in that array."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), arrays.sizes_to_offsets(
            [len(seq) for seq in ids]
        )


class WordEncoder(TextEncoder):
    """Encoder with a per-task word cache, for tokenizers that encode each word independently."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = arrays.normalize_whitespace(texts)
        word_offsets = arrays.find_word_offsets(data)
        words = pc.dictionary_encode(arrays.buffers_to_strings(data, word_offsets))
        ids, id_offsets = arrays.strings_to_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached))
        encoded = [
            self._encode(uncached[i : i + _WORDS_PER_CALL])
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, uncached]
        ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(indices)

    def _encode(self, words: pa.Array) -> pa.Array:
        word_list = (
            arrays.strings_to_buffers(words)[0].tobytes().decode().split(" ")[:-1]
        )
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(words) + 1)
        )
        return arrays.buffers_to_strings(
            np.array(encoding.ids, ID_TYPE), offsets * ID_TYPE.itemsize
        )


def tokenize_to_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    word_by_word: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of `max_tokens`; the last may be shorter.

    Returns one row per piece, with the text column replaced by `piece` (0-based), `start`, `length` and `ids`
    (packed little-endian uint32). `tokenizer_file` uses the `tokenizers` package format and is read on the
    driver. `word_by_word` is several times faster and produces the same ids, provided the tokenizer discards
    whitespace and no token spans it.

    A null or empty text produces one piece containing only `end_id`. Rows are not deduplicated and texts
    are not truncated. Empty input produces no rows.
    """
    source = NormalizedInput(documents)
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    @arrow_udf("array<binary>")
    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = (WordEncoder if word_by_word else TextEncoder)(tokenizer_json.value)
        for texts in batches:
            for text_slice in arrays.iter_text_slices(texts):
                yield _split_token_ids(*encoder(texts[text_slice]), end_id, max_tokens)
        del encoder
        arrays.release_memory()

    pieces = tokenize_batches(make_valid_utf8(source.text(text_column)))
    exploded = repartition_if_small(source.rows).select(
        "*", posexplode_outer(pieces).alias("piece", "ids")
    )
    return source.with_results(
        exploded,
        piece=col("piece"),
        start=col("piece").cast("long") * max_tokens,
        length=(octet_length("ids") / ID_TYPE.itemsize).cast("long"),
        ids=col("ids"),
    ).drop(text_column)


def _split_token_ids(
    ids: np.ndarray, offsets: np.ndarray, end_id: int, max_tokens: int
) -> pa.Array:
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    piece_counts = -(-np.diff(offsets) // max_tokens)
    bounds = np.append(
        offsets[:-1].repeat(piece_counts)
        + max_tokens * arrays.concat_ranges(0, piece_counts),
        len(ids),
    )
    pieces = arrays.buffers_to_strings(ids, bounds * ID_TYPE.itemsize).cast(pa.binary())
    return pa.ListArray.from_arrays(arrays.sizes_to_offsets(piece_counts), pieces)
