"""Connected components computed per scope, such as a dealer. Edges never cross scopes.

A scope whose edges fit in one task is solved with union-find. Larger scopes are first reduced by
randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020): each node is merged into the neighbour with the lowest hash. Each step takes one aggregation and
two joins regardless of node degree, and the number of steps is logarithmic in the graph size, even for long chains.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, struct, xxhash64

from forecourt.operators.joins import lookup_join
from forecourt.session import rows_per_task
from forecourt.storage.scratch import materialize


def connected_components(edges: DataFrame, step: int = 0) -> DataFrame:
    """Given (scope, a, b) edges, return (scope, node, component) for every node that has a neighbour.

    Each component is identified by an arbitrary one of its nodes.
    """
    pairs = edges.where("a <> b").selectExpr(
        "scope", "least(a, b) AS a", "greatest(a, b) AS b"
    )
    pairs = materialize(pairs.distinct())
    large_scopes = (
        pairs.groupBy("scope")
        .count()
        .where(col("count") > rows_per_task(edges.sparkSession))
        .select("scope")
    )
    if large_scopes.isEmpty():
        return _union_find(pairs)

    solved = _union_find(lookup_join(pairs, large_scopes, ["scope"], "left_anti"))
    remaining = lookup_join(pairs, large_scopes, ["scope"], "left_semi")
    parents = materialize(_choose_parents(remaining, step))
    for endpoint in ("a", "b"):
        joined = lookup_join(
            remaining,
            parents.withColumnRenamed("node", endpoint),
            ["scope", endpoint],
            "inner",
        )
        remaining = joined.drop(endpoint).withColumnRenamed("parent", endpoint)
    parent_components = connected_components(remaining, step + 1).withColumnRenamed(
        "node", "parent"
    )
    contracted = lookup_join(parents, parent_components, ["scope", "parent"])
    return materialize(
        solved.unionByName(
            contracted.selectExpr(
                "scope", "node", "coalesce(component, parent) AS component"
            )
        )
    )


def _choose_parents(pairs: DataFrame, step: int) -> DataFrame:
    """Choose each node's parent: whichever of itself and its neighbours has the lowest hash, salted with `step`."""
    ranks = [
        struct(xxhash64(lit(step), name).alias("rank"), col(name).alias("node"))
        for name in ("a", "b")
    ]
    return (
        pairs.select(
            "scope",
            least(*ranks).alias("lowest"),
            explode(array("a", "b")).alias("node"),
        )
        .groupBy("scope", "node")
        .agg(F.min("lowest")["node"].alias("parent"))
    )


def _union_find(pairs: DataFrame) -> DataFrame:
    def label_components(edges: pa.Table) -> pa.Table:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
        nodes, node_type = list(parent), edges["a"].type
        return pa.table(
            {
                "scope": pa.repeat(edges["scope"][0], len(nodes)),
                "node": pa.array(nodes, node_type),
                "component": pa.array([find_root(node) for node in nodes], node_type),
            }
        )

    schema = pairs.selectExpr("scope", "a AS node", "a AS component").schema
    return pairs.groupBy("scope").applyInArrow(label_components, schema)
