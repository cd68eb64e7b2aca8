"""Tests for byte-level and word-level substring deduplication."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import arrays
from forecourt.llm.buckets import find_hot_keys, prepare_shuffle_pieces
from forecourt.llm.pieces import SlidingWindows
from forecourt.llm.repeated_bytes import remove_repeated_bytes
from forecourt.llm.repeated_words import remove_repeated_words
from forecourt.llm.suffix_array import suffix_arrays
from tests.llm import brute_force
from tests.llm.corpora import (
    count_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    count_result_rows,
    with_clashing_columns,
)

BYTE_RESULT_COLUMNS = ("doc_id", "n_bytes", "removed_spans", "kept_bytes")
WORD_RESULT_COLUMNS = ("doc_id", "n_words", "removed_spans", "kept_text")
# Small enough that shared passages in the test corpus trigger hot-key handling.
TINY_BUCKET_BYTES = 64 << 10


def split_into_pieces(windows, texts):
    ids = np.arange(len(texts))
    return windows.documents(
        pa.record_batch(
            {"doc": ids, "variant": ids, "text": pa.array(texts, pa.string())}
        )
    )


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode), max_size=6
    )
)
def test_suffix_arrays_sort_suffixes_per_text(texts):
    data, offsets = arrays.strings_to_buffers(pa.array(texts, pa.binary()))
    expected = [
        offset + i
        for offset, text in zip(offsets, texts)
        for i in sorted(range(len(text)), key=lambda i: text[i:])
    ]
    assert suffix_arrays(data, offsets).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text("ab \n", max_size=60), min_size=1, max_size=5),
    st.integers(1, 9),
    st.booleans(),
)
def test_each_window_maps_to_one_piece_keyed_by_window_content(texts, length, of_words):
    windows = SlidingWindows(length, of_words)
    tokenize = brute_force.split_words if of_words else list
    for span in windows.spans:
        pieces, positions, keys_by_content = (
            windows.cut(split_into_pieces(windows, texts), span),
            [],
            defaultdict(set),
        )
        for header, text in zip(pieces.heads, pieces.strings().to_pylist()):
            tokens = tokenize(text.decode())
            assert (
                tokens
                == tokenize(texts[header["doc"]])[
                    header["start"] : header["start"] + header["length"]
                ]
            )
            contents = [
                tuple(tokens[offset : offset + length])
                for offset in range(len(tokens) - length + 1)
            ]
            assert header["recurs"] or len(set(contents)) == len(contents)
            for offset, content in enumerate(contents):
                positions.append((header["doc"], header["start"] + offset))
                keys_by_content[content].add(header["key"])
        assert positions == [
            (doc_id, offset)
            for doc_id, text in enumerate(texts)
            for offset in range(len(tokenize(text)) - length + 1)
        ]
        assert all(len(window_keys) == 1 for window_keys in keys_by_content.values())


@pytest.mark.parametrize(
    ("length", "options"),
    [(200, {}), (200, {"bucket_bytes": TINY_BUCKET_BYTES}), (17, {})],
)
def test_remove_repeated_bytes_matches_brute_force(spark, length, options):
    rows = make_edge_case_documents(family=60)
    deduped_df = remove_repeated_bytes(
        with_clashing_columns(documents(spark, rows)), length, **options
    )
    assert count_result_rows(deduped_df, *BYTE_RESULT_COLUMNS) == count_rows(
        brute_force.without_repeated_bytes(rows, length)
    )


@pytest.mark.parametrize(
    ("length", "options"),
    [(20, {}), (20, {"bucket_bytes": TINY_BUCKET_BYTES}), (3, {})],
)
def test_remove_repeated_words_matches_brute_force(spark, length, options):
    rows = [
        row
        for row in make_edge_case_documents(family=60)
        if length > 3 or row[0] != 20_001
    ]
    deduped_df = remove_repeated_words(
        with_clashing_columns(documents(spark, rows)), length, **options
    )
    assert count_result_rows(deduped_df, *WORD_RESULT_COLUMNS) == count_rows(
        brute_force.without_repeated_words(rows, length)
    )


def test_matches_never_span_documents_and_partial_characters_are_replaced(spark):
    rows = [(1, "abcd"), (2, "efgh"), (3, "cdef"), (4, "xyzé"), (5, "xyzè")]
    deduped_df = remove_repeated_bytes(documents(spark, rows), min_bytes=4)
    assert count_result_rows(deduped_df, "kept_text") == count_rows(
        [("abcd",), ("efgh",), ("cdef",), ("�",), ("�",)]
    )


@pytest.mark.parametrize(
    "windows", [SlidingWindows(200, of_words=False), SlidingWindows(20, of_words=True)]
)
def test_splits_hot_keys_for_passage_shared_by_all_documents(spark, windows):
    rng = random.Random(2)
    passage = generate_prose(rng, 50)
    texts = [
        f"{generate_prose(rng, 30)} {passage} {generate_prose(rng, 30)}"
        for _ in range(400)
    ]
    df = documents(
        spark,
        [(i, i, text) for i, text in enumerate(texts)],
        "doc long, variant int, text string",
    )

    def get_max_size_per_key(hot_keys):
        pieces = prepare_shuffle_pieces(
            split_into_pieces(windows, texts), windows, hot_keys
        )
        return pieces.key_totals(pieces.heads["size"]).max()

    assert get_max_size_per_key(np.array([], np.int64)) > 50_000
    assert get_max_size_per_key(find_hot_keys(df, windows, limit=5_000)) < 7_000


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []
