"""Co-locate rows that share a key without materializing candidate pairs.

Rows are grouped into families by the lowest node they share a key with, and each family is split into blocks of
bounded weight. A tile is a pair of blocks, or a block paired with itself. Each row is replicated to one tile per
block in its family, plus one per other block it shares a key with. Any two rows with a common key are therefore
paired in exactly one tile, however many keys they share. A row in a small family is shuffled once, while a large
family is spread over many tiles and tasks. Rows are assigned to blocks by hash, so one side of a tile may be empty.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from forecourt.functions.base import make_struct
from forecourt.llm import arrays
from forecourt.llm.frames import stage, join_aggregate
from forecourt.session import shuffle_partitions

TILE_KEY = ["left", "right"]

_BLOCK_BYTES = 2 << 20


def weight_in_rows(size: Column, block_rows: int) -> Column:
    """Convert a text size to an equivalent row count, so that blocks of long texts hold fewer rows."""
    return least(floor(size / (_BLOCK_BYTES / block_rows)) + 1, lit(block_rows))


def route_to_tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Assign `tiles` of (left, right, on_left) to each (node, keys, weight) row that shares a key with another.

    The total weight of a block is limited to approximately `block_rows`.
    """
    node_keys = nodes.select("node", "weight", explode("keys").alias("key"))
    node_ranges = node_keys.groupBy("key").agg(
        F.min("node").alias("lowest"), F.max("node").alias("highest")
    )
    shared_by_node = join_aggregate(
        node_keys, node_ranges.where("lowest < highest"), "key"
    ).groupBy("node", "weight")
    families = stage(
        shared_by_node.agg(
            F.min("lowest").alias("family"), collect_list("key").alias("keys")
        )
    )

    block_counts = families.groupBy("family").agg(
        ceil(F.sum("weight") / block_rows).alias("parts")
    )
    assigned = join_aggregate(families, block_counts, "family").withColumn(
        "block", _block_id(pmod(xxhash64("node"), "parts"))
    )
    family_blocks = transform(sequence(lit(0), col("parts") - 1), _block_id)

    # Block ids within a family can be derived from its block count, so only cross-family keys need the join.
    assigned_keys = assigned.select(
        "node", "family", "block", explode("keys").alias("key")
    )
    key_blocks = assigned_keys.selectExpr(
        "key", "family AS other_family", "block AS other"
    ).distinct()
    cross_family = join_aggregate(assigned_keys, key_blocks, "key").where(
        "family <> other_family"
    )
    external_blocks = cross_family.groupBy("node").agg(
        collect_set("other").alias("others")
    )
    blocks = concat(family_blocks, coalesce("others", array()))
    return assigned.join(external_blocks, "node", "left").select(
        "node", transform(blocks, _make_tile).alias("tiles")
    )


def _block_id(part: Column) -> Column:
    return xxhash64("family", part.cast("long"))


def _make_tile(other: Column) -> Column:
    return make_struct(
        left=least("block", other),
        right=greatest("block", other),
        on_left=col("block") <= other,
    )


def compare_tiles(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `compare` on batches of complete tiles, a few megabytes each, along with the tile offsets.

    `df` must have a `text` column. Each row is replicated to all of its `tiles`.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, offsets in arrays.rebatch_by_key(batches, TILE_KEY):
            sizes = np.diff(arrays.strings_to_buffers(tiles["text"])[1][offsets])
            for chunk in arrays.slice_by_size(sizes, arrays.SLICE_BYTES):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                yield compare(
                    tiles[chunk_offsets[0] : chunk_offsets[-1]],
                    chunk_offsets - chunk_offsets[0],
                )
        arrays.release_memory()

    replicated = df.select("*", inline("tiles")).drop("tiles")
    partitioned = replicated.repartition(shuffle_partitions(df.sparkSession), *TILE_KEY)
    return partitioned.sortWithinPartitions(*TILE_KEY).mapInArrow(
        compare_partition, schema
    )
