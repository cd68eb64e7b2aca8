import math

import numpy as np
import pytest

from forecourt.llm.grid_join import (
    find_candidate_intervals,
    find_near_duplicate_vectors,
    compute_principal_axes,
)
from tests.llm.brute_force import cosine_clusters
from tests.llm.corpora import (
    count_rows,
    documents,
    count_result_rows,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(("threshold", "block_rows"), [(0.95, 4096), (0.99, 20)])
def test_link_counts_and_components_match_brute_force(spark, threshold, block_rows):
    rng = np.random.default_rng(9)
    random_vectors = rng.normal(size=(450, 6)) * [3, 2, 1, 1, 0.3, 0.1]
    dense_cluster = random_vectors[0] + rng.normal(size=(150, 6)) * 0.2
    vectors = [
        *random_vectors.tolist(),
        *dense_cluster.tolist(),
        *[random_vectors[1].tolist()] * 40,
    ]
    vectors += [
        (random_vectors[2] * scale).tolist() for scale in (1e-200, 7, 1e200, -1)
    ]
    vectors += [
        None,
        None,
        [],
        [0.0] * 6,
        [0.0] * 6,
        [1, 2],
        [1, 2.01],
        [1, 2, 0],
        [1.0] * 9,
        [1.0] * 9,
    ]
    vectors += [
        [invalid, 1, 1, 1, 1, 1] for invalid in (None, math.nan, math.inf, -math.inf)
    ] * 2
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[5], (None, vectors[6]), (None, None)]
    df = with_clashing_columns(documents(spark, rows, SCHEMA))
    result = find_near_duplicate_vectors(
        df, threshold, grid_axes=4, block_rows=block_rows
    )
    expected = [(*row, row[0] == row[2]) for row in cosine_clusters(rows, threshold)]
    assert count_result_rows(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == count_rows(expected)


def test_prunes_distant_intervals_without_missing_close_pairs():
    points = np.random.default_rng(10).uniform(size=(1500, 2))
    points = points[np.lexsort(np.floor(points / 0.05).T[::-1])]
    comparison_counts = np.zeros((1500, 1500), int)
    for a, b in find_candidate_intervals(
        points, range(1500), range(1500), reach=0.05**2, leaf_rows=16
    ):
        comparison_counts[a.start : a.stop, b.start : b.stop] += 1
    is_close = np.triu(np.linalg.norm(points[:, None] - points, axis=2) <= 0.05)
    assert (comparison_counts[is_close] == 1).all()
    assert comparison_counts.mean() < 0.1


def test_principal_axes_are_ordered_by_descending_variance(spark):
    vectors = np.random.default_rng(11).normal(size=(200, 3)) * [0.1, 2, 0.5] + [
        9,
        0,
        0,
    ]
    axes = compute_principal_axes(
        documents(
            spark, [(vector,) for vector in vectors.tolist()], "vector array<double>"
        ),
        2,
    )
    assert abs(axes).argmax(axis=0).tolist() == [1, 2]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(documents(spark, [], SCHEMA)).collect() == []
