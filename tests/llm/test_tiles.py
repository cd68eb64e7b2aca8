import random
from itertools import combinations

import pytest

from forecourt.llm.tiles import route_to_tiles
from tests.support import create_df


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_rows_sharing_a_key_are_paired_in_exactly_one_tile(spark, block_rows):
    rng = random.Random(3)
    keys_by_node = {
        node: {*rng.sample(range(1, 300), 3), *([0] if node % 3 == 0 else [])}
        for node in range(120)
    }
    keys_by_node[120] = {1000}
    rows = [(node, list(node_keys), 1) for node, node_keys in keys_by_node.items()]
    nodes_df = create_df(spark, rows, "node long, keys array<long>, weight long")
    tiles_by_node = dict(route_to_tiles(nodes_df, block_rows).collect())

    candidate_pairs = [
        (a, b)
        for a, b in combinations(keys_by_node, 2)
        if keys_by_node[a] & keys_by_node[b]
    ]
    assert tiles_by_node.keys() == {node for pair in candidate_pairs for node in pair}
    for a, b in candidate_pairs:
        matching_assignments = [
            (left, right, left == right or not on_left)
            for left, right, on_left in tiles_by_node[a]
        ]
        assert (
            sum(matching_assignments.count(tuple(tile)) for tile in tiles_by_node[b])
            == 1
        )
