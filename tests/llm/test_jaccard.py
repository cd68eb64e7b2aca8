import random
from collections import Counter
from itertools import combinations

import pytest

from forecourt.llm.jaccard import Banding, drop_near_duplicates, jaccard_join
from forecourt.llm.tiles import route_to_tiles
from tests.llm.brute_force import jaccard_clusters
from tests.llm.corpora import (
    count_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    count_result_rows,
    with_clashing_columns,
)


@pytest.mark.parametrize("threshold", [0.02, 0.5, 0.8, 0.95, 1])
def test_banding_maximizes_rows_per_band_for_target_recall(threshold):
    num_bands, band_size = banding = Banding.for_recall(
        threshold, 0.999, max_hashes=128
    )
    assert (
        banding.recall(threshold)
        >= 0.999
        > Banding(128 // (band_size + 1), band_size + 1).recall(threshold)
    )
    assert num_bands * band_size <= 128 or band_size == 1


def test_rows_sharing_a_key_are_paired_in_exactly_one_bounded_tile(spark):
    rng = random.Random(7)
    keys = {
        node: {rng.randrange(400), rng.randrange(400), *([-1, -2] if node % 3 else [])}
        for node in range(300)
    }
    rows = [(node, list(node_keys), 1) for node, node_keys in keys.items()]
    nodes = documents(spark, rows, "node long, keys array<long>, weight int")
    tiles = {}
    for node, left, right, on_left in (
        route_to_tiles(nodes, 20).selectExpr("node", "inline(tiles)").collect()
    ):
        tiles.setdefault((left, right), []).append((node, on_left))
    pair_counts = Counter(
        (a, b)
        for (left, right), rows in tiles.items()
        for (a, a_on_left), (b, b_on_left) in combinations(sorted(rows), 2)
        if left == right or a_on_left != b_on_left
    )
    assert all(
        pair_counts[a, b] == 1 for a, b in combinations(keys, 2) if keys[a] & keys[b]
    )
    assert max(map(len, tiles.values())) < 70


@pytest.mark.parametrize(
    ("threshold", "gram_words", "block_rows"), [(0.8, 5, 768), (0.5, 3, 8)]
)
def test_link_counts_and_clusters_match_brute_force(
    spark, threshold, gram_words, block_rows
):
    words = generate_prose(random.Random(8), 200).split()
    # Adjacent documents in this chain share 40 of 50 five-word shingles, a Jaccard similarity of exactly 0.8.
    chain = [
        (40_000 - start, " ".join(words[start : start + 49]))
        for start in range(0, 150, 5)
    ]
    rows = make_edge_case_documents() + chain
    joined = jaccard_join(
        with_clashing_columns(documents(spark, rows)),
        threshold,
        gram_words,
        block_rows=block_rows,
    )
    assert count_result_rows(joined, "doc_id", "n_links", "class_id") == count_rows(
        jaccard_clusters(rows, threshold, gram_words)
    )


def test_tile_with_empty_side_adds_no_links(spark):
    # With as many blocks as documents, hashing leaves some blocks empty and assigns several documents to others.
    rows = [
        (doc_id, f"{generate_prose(random.Random(1), 100)} ending{doc_id}")
        for doc_id in range(24)
    ]
    joined = jaccard_join(documents(spark, rows), block_rows=1)
    assert count_result_rows(joined, "doc_id", "n_links", "class_id") == count_rows(
        (doc_id, 23, 0) for doc_id, _ in rows
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    first, second, third = (
        generate_prose(random.Random(seed), 100) for seed in range(3)
    )
    rows = [
        (5, first),
        (3, f"{first} more"),
        (9, first),
        (7, second),
        (7, second),
        (7, third),
        (None, ""),
        (1, None),
    ]
    deduplicated = drop_near_duplicates(
        df := with_clashing_columns(documents(spark, rows))
    )
    assert deduplicated.columns == df.columns
    assert count_result_rows(deduplicated, "doc_id", "text") == count_rows(
        [(3, f"{first} more"), (7, second), (7, third), (None, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
