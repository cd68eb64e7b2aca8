"""Test the queries on the sample tables against brute-force results or held-out labels."""

import os
import zlib
from collections import Counter
from hashlib import sha256
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from forecourt.llm import queries
from tests.llm import brute_force
from tests.llm.test_packing import sequence_lengths, tokenizer_file
from tests.support import assert_same_rows, collect_rows, get_sample_data_dir


@pytest.fixture(scope="module")
def source():
    return get_sample_data_dir("sf0.001")


def table(source, name="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{source}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def total_span_length(spans):
    return sum(end - start for start, end in spans)


def test_suffix_array_dedup(spark, source):
    deduped = brute_force.without_repeated_bytes(table(source), 200)
    expected = [
        (
            doc_id,
            n_bytes,
            total_span_length(spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in deduped
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, source), expected)


def test_substring_dedup(spark, source):
    deduped = brute_force.without_repeated_words(table(source), 20)
    expected = [
        (
            doc_id,
            n_words,
            total_span_length(spans),
            sha256(kept_text.encode()).hexdigest(),
        )
        for doc_id, n_words, spans, kept_text in deduped
    ]
    assert_same_rows(queries.substring_dedup(spark, source), expected)


def test_line_dedup(spark, source):
    assert_same_rows(
        queries.line_dedup(spark, source),
        brute_force.without_repeated_lines(table(source)),
    )


def test_ngram_jaccard_join(spark, source):
    expected = [
        (doc_id, class_id, n_links)
        for doc_id, n_links, class_id in brute_force.jaccard_clusters(table(source))
    ]
    assert_same_rows(queries.ngram_jaccard_join(spark, source), expected)


def test_embedding_near_dedup(spark, source):
    clustered_rows = brute_force.cosine_clusters(
        table(source, "embeddings", ("vec_id", "embedding"))
    )
    assert_same_rows(
        queries.embedding_near_dedup(spark, source),
        [(*row, row[0] == row[2]) for row in clustered_rows],
    )


def test_source_mixing(spark, source):
    rows = table(source, columns=("doc_id", "text", "source"))
    word_counts = Counter()
    for _, text, source_name in rows:
        word_counts[source_name] += len(brute_force.split_words(text))
    targets = brute_force.redistribute_targets(
        word_counts, dict(zip(sorted(word_counts), cycle((5, 2, 1)))), 1.5, 2
    )
    mixed_df = (
        queries.source_mixing(spark, source)
        .where("taken IN (0, size, 2 * size)")
        .drop("taken", "copies")
    )
    expected = [
        (
            doc_id,
            len(brute_force.split_words(text)),
            word_counts[source_name],
            targets[source_name],
        )
        for doc_id, text, source_name in rows
    ]
    assert_same_rows(mixed_df, expected)


def test_best_fit_packing(spark, source):
    tokenizer, expected = Tokenizer.from_file(tokenizer_file()), []
    for doc_id, text in table(source):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = np.split(token_ids, range(2048, len(token_ids), 2048))
        expected += [
            (doc_id, i, 2048 * i, len(chunk), zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    packed = collect_rows(queries.best_fit_packing(spark, source))
    assert sorted(row[:5] for row in packed) == sorted(expected)
    packed_lengths = sequence_lengths(
        (sequence, offset, length) for _, _, _, length, _, sequence, offset in packed
    )
    assert packed_lengths == brute_force.best_fit_loads(
        [row[3] for row in expected], 2048
    )


def test_html_extraction(spark, source):
    pages = queries.html_extraction(spark, source).collect()
    assert sorted(page[:2] for page in pages) == sorted(
        table(source, "pages", ("page_id", "url"))
    )
    for page in pages:
        assert (
            page.text.startswith("- ") and page.title in page.text and "©" in page.text
        )
        assert "track(" not in page.text and "margin" not in page.text


def test_quality_classifier_predicts_held_out_labels_without_leakage(
    spark, sample, tmp_path
):
    labels = dict(table(sample, "labels", ("doc_id", "quality")))
    scored_rows = collect_rows(queries.quality_classifier(spark, sample))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in scored_rows
    )
    predictions = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in labels
    }
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    prediction == quality
                    for doc_id, prediction in predictions.items()
                    if labels[doc_id] == quality
                ]
            )
            > 0.95
        )

    flipped_labels = [
        1 - quality if doc_id in predictions else quality
        for doc_id, quality in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    os.symlink(f"{sample}/documents.parquet", tmp_path / "documents.parquet")
    assert_same_rows(queries.quality_classifier(spark, str(tmp_path)), scored_rows)
