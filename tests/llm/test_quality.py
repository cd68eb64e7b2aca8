import random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.quality import (
    fit_bradley_terry,
    classify_quality,
    fit_ranker,
    preferences_from_labels,
)
from forecourt.llm.queries import fit_and_classify_quality
from forecourt.llm.text_features import text_features
from tests.llm.corpora import (
    count_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    count_result_rows,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_texts(count: int) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, quality) rows of prose, corrupting every fourth text and labelling it 0."""
    rng, rows = random.Random(12), []
    for doc_id in range(count):
        words = generate_prose(rng, rng.randint(30, 200)).split()
        corrupted_text = rng.choice(
            [
                " | ".join(words),
                "!! ".join(words).upper(),
                " ".join(sorted(words[:3] * 40)),
            ]
        )
        rows.append(
            (doc_id, " ".join(words), 1) if doc_id % 4 else (doc_id, corrupted_text, 0)
        )
    return rows


@pytest.fixture(scope="module")
def trained(spark):
    rows = make_labelled_texts(400)
    df = documents(spark, [row[:2] for row in rows])
    labels_df = documents(
        spark,
        [(doc_id, quality) for doc_id, _, quality in rows[:150]]
        + [(None, 1), (1, None)],
        LABELS_SCHEMA,
    )
    return (
        rows,
        df,
        labels_df,
        fit_ranker(df, preferences_from_labels(labels_df, max_examples=60)),
    )


def test_weights_are_recovered_from_noisy_preferences():
    rng = np.random.default_rng(13)
    weights = np.array([2.0, -1.0, 0.0])
    features, (a, b) = rng.normal(size=(500, 3)), rng.integers(500, size=(2, 30_000))
    a_wins = rng.uniform(size=30_000) < 1 / (
        1 + np.exp((features[b] - features[a]) @ weights)
    )
    fitted_weights = fit_bradley_terry(
        features, np.where(a_wins, a, b), np.where(a_wins, b, a), penalty=1e-6
    )
    assert fitted_weights == pytest.approx(weights, abs=0.1)


def test_features_use_full_text_and_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_documents(family=1)]
    batch_features = text_features(pa.array(texts))
    assert np.isfinite(batch_features).all()
    assert all(
        (text_features(pa.array([text])) == row).all()
        for text, row in zip(texts, batch_features)
    )
    assert (
        (text_features(pa.array([f"{text} ###" for text in texts])) != batch_features)
        .any(axis=1)
        .all()
    )


def test_unlabelled_documents_are_classified_correctly(trained):
    rows, df, labels_df, ranker = trained
    scored_df = classify_quality(df, ranker, reject=labels_df)
    assert count_result_rows(scored_df, "doc_id", "predicted") == count_rows(
        (doc_id, quality) for doc_id, _, quality in rows
    )


def test_rejects_requested_fraction_of_corpus(trained):
    _, df, _, ranker = trained
    scored_rows = sorted(
        count_result_rows(
            classify_quality(df, ranker, reject=0.6), "strength", "predicted"
        ).elements()
    )
    predictions = [predicted for _, predicted in scored_rows]
    assert predictions == sorted(predictions) and 230 <= predictions.count(0) <= 240


def test_edge_case_scores_depend_only_on_text(spark, trained):
    rows = make_edge_case_documents(family=2)
    scored_df = classify_quality(
        with_clashing_columns(documents(spark, rows)), trained[-1], reject=0.3
    )
    actual = list(
        count_result_rows(scored_df, "doc_id", "text", "score", "predicted").elements()
    )
    scores_by_text = {}
    assert count_rows(row[:2] for row in actual) == count_rows(rows)
    for _, text, score, predicted in actual:
        assert 0 <= score == scores_by_text.setdefault(text or "", score) <= 1
        assert predicted == (score >= 0.5)


def test_accepts_all_documents_with_single_class_labels(spark):
    labels_df = documents(spark, [(doc_id, 0) for doc_id in range(9)], LABELS_SCHEMA)
    scored_df = fit_and_classify_quality(
        documents(spark, [(doc_id, "word " * doc_id) for doc_id in range(9)]), labels_df
    )
    assert count_result_rows(scored_df, "predicted") == count_rows([(1,)] * 9)


def test_empty_input_returns_no_rows(spark, trained):
    assert fit_and_classify_quality(documents(spark, []), trained[2]).collect() == []
