"""Group linked rows into duplicate classes without materializing the similarity graph's edge list.

Each task reduces the links it finds to a link count and a local union-find root per row. This compact output
preserves both node degrees and connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, monotonically_increasing_id

from forecourt.llm.frames import stage, join_aggregate
from forecourt.operators.components import connected_components

LINK_COUNTS_SCHEMA = "node long, links long, root long"


class LinkCounter:
    """Tracks link counts and union-find roots in one task. Each row is a `node` representing `copies` identical rows."""

    def __init__(self, batch: pa.RecordBatch | pa.Table):
        self._nodes = batch["node"].to_numpy()
        self._copies = batch["copies"].to_numpy()
        self._links = np.zeros(len(batch), np.int64)
        self._roots = np.arange(len(batch))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link the rows `a[i]` and `b[i]`; no pair may be added twice."""
        np.add.at(self._links, a, self._copies[b])
        np.add.at(self._links, b, self._copies[a])
        while (roots_differ := self._roots[a] != self._roots[b]).any():
            a = self._roots[a[roots_differ]]
            b = self._roots[b[roots_differ]]
            np.minimum.at(self._roots, np.maximum(a, b), np.minimum(a, b))
            while (self._roots != (grandparents := self._roots[self._roots])).any():
                self._roots = grandparents

    def rows(self) -> pa.RecordBatch:
        """Return the rows with at least one link as a batch matching `LINK_COUNTS_SCHEMA`."""
        batch = pa.record_batch(
            {
                "node": self._nodes,
                "links": self._links,
                "root": self._nodes[self._roots],
            }
        )
        return batch.filter(self._links > 0)


def dedup_by_digest(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate on `digest`, adding a `node` id, `copies` and `first_id`. `extra_columns` must be constant per digest."""
    deduped_df = df.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min("id").alias("first_id"),
        *[first(name).alias(name) for name in extra_columns],
    )
    return stage(deduped_df.withColumn("node", monotonically_increasing_id()))


def assign_duplicate_classes(
    deduped_df: DataFrame, link_counts_df: DataFrame
) -> DataFrame:
    """Return (digest, n_links, class_id) for each `dedup_by_digest` row that has a link or an exact duplicate."""
    link_counts_df = stage(link_counts_df)
    components_df = connected_components(
        link_counts_df.selectExpr("0 AS scope", "node AS a", "root AS b")
    ).drop("scope")
    linked_df = (
        link_counts_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "node")
    )
    members_df = stage(
        deduped_df.join(linked_df, "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "nvl(links, 0) + copies - 1 AS n_links",
            "nvl(component, node) AS component",
        )
        .where("n_links > 0")
    )
    class_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("class_id")
    )
    return join_aggregate(members_df, class_ids_df, "component").select(
        "digest", "n_links", "class_id"
    )
