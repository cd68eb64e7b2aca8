import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

import corpus_pipeline
from forecourt.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    count_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    count_result_rows,
    with_clashing_columns,
)
from tests.llm.test_packing import sequence_lengths, tokenizer_file
from tests.llm.test_quality import LABELS_SCHEMA, make_labelled_texts

SCHEMA = "doc_id long, text string, source string, n_chars long"
ORIGINAL = 50_000
NEAR_COPY = 50_001
EXACT_COPY = 50_002
# Input columns whose names collide with the operators' output columns.
RESULT_COLUMNS = "score predicted n_lines n_removed kept_text n_links class_id size copies copy length ids".split()


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labelled_rows = make_labelled_texts(200)
    text = generate_prose(random.Random(14), 150)
    rows = [
        (10_000 + doc_id, text) for doc_id, text, _ in labelled_rows
    ] + make_edge_case_documents(family=4)
    rows += [(ORIGINAL, text), (NEAR_COPY, f"{text} lokalo"), (EXACT_COPY, text)]
    rows = [
        (doc_id, text, [None, "a", "b"][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in rows
    ]
    df = with_clashing_columns(documents(spark, rows, SCHEMA))
    df.withColumns(dict.fromkeys(RESULT_COLUMNS, lit("own"))).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = documents(
        spark,
        [(10_000 + doc_id, quality) for doc_id, _, quality in labelled_rows],
        LABELS_SCHEMA,
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, source):
    """Run the pipeline once and return its input followed by each stage's output."""
    stage_dfs = [spark.read.parquet(f"{source}/documents.parquet")]

    def capture_stage(df):
        stage_dfs.append(materialize(df))
        return stage_dfs[-1]

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(corpus_pipeline, "stage", capture_stage)
        assert corpus_pipeline.run(spark, source) is stage_dfs[-1]
    return stage_dfs


def texts(df):
    return list(count_result_rows(df, "doc_id", "text").elements())


def test_intermediate_stages_preserve_input_columns(outputs):
    for df in outputs[1:-1]:
        assert df.dtypes == outputs[0].dtypes
        assert set(count_result_rows(df, *RESULT_COLUMNS)) == {
            ("own",) * len(RESULT_COLUMNS)
        }


def test_quality_filter_drops_corrupted_documents_and_keeps_clean_ones(outputs):
    retained_ids = {doc_id for doc_id, _ in texts(outputs[1])}
    assert all(
        (10_000 + doc_id in retained_ids) == bool(quality)
        for doc_id, _, quality in make_labelled_texts(200)
    )


def test_line_dedup_removes_duplicate_lines_and_drops_emptied_documents(outputs):
    deduped = brute_force.without_repeated_lines(texts(outputs[1]))
    expected = [
        (doc_id, kept_text, len(kept_text))
        for doc_id, n_lines, n_removed, kept_text in deduped
        if n_removed < n_lines or not n_lines
    ]
    actual_df = outputs[2].withColumn("text", expr("nvl(text, '')"))
    assert count_result_rows(actual_df, "doc_id", "text", "n_chars") == count_rows(
        expected
    )
    assert EXACT_COPY not in dict(texts(outputs[2]))


def test_near_dedup_keeps_one_document_per_cluster(outputs):
    assert NEAR_COPY in dict(texts(outputs[2]))
    assert dict(texts(outputs[3])).keys() & {ORIGINAL, NEAR_COPY} == {ORIGINAL}
    assert not any(
        n_links for _, n_links, _ in brute_force.jaccard_clusters(texts(outputs[3]))
    )
    indexed_texts = [(i, text) for i, (_, text) in enumerate(texts(outputs[2]))]
    assert outputs[3].count() == len(
        {class_id for *_, class_id in brute_force.jaccard_clusters(indexed_texts)}
    )


def test_mixing_upsamples_documents_and_every_copy_is_packed(outputs):
    copy_counts = count_rows(texts(outputs[4]))
    assert set(copy_counts.values()) == {1, 2} and set(copy_counts) <= set(
        texts(outputs[3])
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text in copy_counts.elements():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (doc_id, chunk.tobytes())
            for chunk in np.split(token_ids, range(2048, len(token_ids), 2048))
        ]
    assert count_result_rows(outputs[5], "doc_id", "ids") == count_rows(expected)
    assert (
        max(
            sequence_lengths(
                count_result_rows(
                    outputs[5], "sequence_id", "offset", "length"
                ).elements()
            )
        )
        <= 2048
    )


@pytest.mark.parametrize("job", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, source, side_by_side, job):
    def check(job):
        assert (
            dict(corpus_pipeline.STAGES)[job](
                spark, documents(spark, [], SCHEMA), source
            ).collect()
            == []
        )

    side_by_side(check)


@pytest.mark.parametrize("job", dict(corpus_pipeline.STAGES))
def test_all_null_rows_are_kept_or_dropped_as_documented(
    spark, source, side_by_side, job
):
    def check(job):
        result_df = dict(corpus_pipeline.STAGES)[job](
            spark, documents(spark, [(None,) * 4] * 2, SCHEMA), source
        )
        assert len(result_df.collect()) == {
            "ngram_jaccard_join": 1,
            "source_mixing": 0,
        }.get(job, 2)

    side_by_side(check)
