import random

import pytest

from forecourt.llm import sketches
from tests.llm.brute_force import jaccard, build_shingles, split_words
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_prose,
    count_result_rows,
    with_clashing_columns,
)


def test_sketch_contains_bottom_k_shingle_hashes(spark):
    rows = make_edge_case_documents(family=3)
    df = with_clashing_columns(documents(spark, rows)).withColumn(
        "all", sketches.compute_sketch("text", k=10**6)
    )
    fingerprinted_df = sketches.fingerprint_documents(df).withColumn(
        "read", sketches.from_fingerprint("fingerprint")
    )
    actual = list(
        count_result_rows(
            fingerprinted_df,
            "text",
            "all",
            "sketch",
            "read",
            "fingerprint",
            "n_shingles",
        ).elements()
    )
    assert len(actual) == len(rows)
    fingerprints = {}
    for text, hashes, sketch, decoded_sketch, fingerprint, estimate in actual:
        shingle_count = len(build_shingles(text)) if split_words(text) else 0
        assert len(hashes) == shingle_count
        assert sketch == decoded_sketch == tuple(sorted(hashes)[: sketches.SKETCH_SIZE])
        assert estimate == pytest.approx(
            shingle_count, rel=0.3 if shingle_count >= sketches.SKETCH_SIZE else 0
        )
        assert (
            fingerprints.setdefault(tuple(split_words(text)), fingerprint)
            == fingerprint
        )
    plan = fingerprinted_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_jaccard_and_containment_are_exact_for_short_texts_and_approximate_for_long_texts(
    spark,
):
    rng, pairs = random.Random(5), []
    for length in (10, 30, 800, 3000):
        shared, left, right = (generate_prose(rng, length) for _ in range(3))
        pairs += [(shared, shared), (shared, f"{shared} {left}")]
        pairs += [(f"{shared} {left}", f"{right} {shared}"), (left, right)]
    sketch_a = sketches.compute_sketch("a")
    sketch_b = sketches.compute_sketch("b")
    df = documents(spark, pairs, "a string, b string").withColumns(
        {"x": sketch_a, "y": sketch_b}
    )
    for row in df.select(
        "a",
        "b",
        sketches.estimate_jaccard("x", "y"),
        sketches.estimate_containment("x", "y"),
    ).collect():
        left = build_shingles(row.a)
        right = build_shingles(row.b)
        exact = jaccard(left, right), len(left & right) / len(left)
        assert row[2:] == pytest.approx(
            exact, abs=0.15 if len(right) >= sketches.SKETCH_SIZE else 1e-9
        )


def test_blank_texts_are_similar_only_to_each_other(spark):
    df = documents(
        spark, [(None, " "), ("", "word"), ("word", None)], "a string, b string"
    )
    sketch_a = sketches.compute_sketch("a")
    sketch_b = sketches.compute_sketch("b")
    assert df.select(
        sketches.estimate_jaccard(sketch_a, sketch_b),
        sketches.estimate_containment(sketch_a, sketch_b),
    ).collect() == [(1, 1), (0, 1), (0, 0)]


def test_merged_sketches_of_overlapping_parts_match_full_text_sketch(spark):
    words = generate_prose(random.Random(6), 9000).split()
    parts = [
        ("parts", " ".join(words[start : start + 1004]))
        for start in range(0, 9000, 1000)
    ]
    df = documents(
        spark,
        [*parts, ("whole", " ".join(words)), (None, None)],
        "hash string, text string",
    )
    merged = dict(
        sketches.merge_sketches_by_group(
            sketches.fingerprint_documents(df), ["hash"]
        ).collect()
    )
    assert (
        merged["parts"] == merged["whole"]
        and len(merged["whole"]) == sketches.SKETCH_SIZE
    )
    assert merged[None] == []


def test_empty_input_returns_no_rows(spark):
    assert sketches.fingerprint_documents(documents(spark, [])).collect() == []
