"""Near-duplicate vector detection using the epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least t are at most epsilon = sqrt(2 - 2t) apart, as are their
projections. The vectors are sorted by cell in a grid of that width over the leading principal axes.
Pairs of intervals in this order are split and joined recursively, and pruned when their bounding boxes are
more than epsilon apart. Spark runs the recursion level by level down to blocks, and it continues inside a
task for each remaining block pair. The result is exact; the axes only affect how much can be pruned.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    expr,
    floor,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from forecourt.llm.frames import NormalizedInput, stage
from forecourt.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    dedup_by_digest,
    assign_duplicate_classes,
)
from forecourt.llm.tiles import TILE_KEY
from forecourt.session import shuffle_partitions

_FAN_OUT = 16
_LEAF_ROWS = 512
_MAX_COMPONENTS_FOR_AXES = 2048
# Added to epsilon squared; far larger than any rounding error in a distance.
_FLOAT_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    grid_axes: int = 12,
    block_rows: int = 4096,
) -> DataFrame:
    """Link all vectors whose cosine similarity, computed in double precision, is at least `threshold`.

    Adds `n_links` (the number of other rows linked directly), `component_id` (the smallest id in the connected
    component, including the row's own) and `kept` (whether that is the row's id). Identical vectors are
    deduplicated before comparison, and links are counted per block pair without being materialized.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links, and vectors of
    different dimensions are never linked. Duplicate rows are linked to each other. Null ids are ignored when
    choosing `component_id`, which is null if all ids in the component are null. Empty input returns no rows.
    """
    source = NormalizedInput(vectors)
    vector = source[vector_column]
    digest = struct(
        xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high")
    )
    hashed_df = source.rows.withColumn("digest", digest)
    valid_df = hashed_df.where(_is_valid_vector(vector)).withColumns(
        {"id": source[id_column], "vector": vector}
    )
    distinct_df = dedup_by_digest(valid_df, "vector")

    epsilon_sq = 2 - 2 * threshold + _FLOAT_TOLERANCE
    sorted_df, num_blocks = _assign_grid_blocks(
        distinct_df,
        compute_principal_axes(distinct_df, grid_axes),
        math.sqrt(epsilon_sq),
        block_rows,
    )
    tiles = _find_candidate_block_pairs(sorted_df, num_blocks, grid_axes, epsilon_sq)
    tile_blocks = tiles.withColumn("block", explode(array_distinct(array(*TILE_KEY))))
    tiled_df = sorted_df.join(tile_blocks, "block").repartition(
        shuffle_partitions(vectors.sparkSession), *TILE_KEY
    )
    link_counts = tiled_df.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: _join_tile(tile, threshold, epsilon_sq), LINK_COUNTS_SCHEMA
    )

    component_id = coalesce("class_id", source[id_column])
    return source.with_results(
        hashed_df.join(
            assign_duplicate_classes(distinct_df, link_counts), "digest", "left"
        ),
        n_links=coalesce("n_links", lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(source[id_column]),
    )


def compute_principal_axes(df: DataFrame, num_axes: int) -> np.ndarray:
    """Return the leading principal axes as matrix columns, computed from the moments of all the unit vectors."""
    modal_dim = df.agg(mode(size("vector"), True)).first()[0]
    dim = min(modal_dim or 1, _MAX_COMPONENTS_FOR_AXES)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            points = np.column_stack(
                [_normalize_vectors(batch["vector"], dim), np.ones(len(batch))]
            )
            sums += points.T @ points
        cells = np.flatnonzero(np.tril(sums))
        yield pa.record_batch({"cell": cells, "value": sums.flat[cells]})

    partial_sums = df.select("vector").mapInArrow(
        compute_moments, "cell long, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros((dim + 1, dim + 1))
    sums.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        sums[-1, -1], 1
    )
    axes = np.linalg.eigh(scatter, UPLO="L").eigenvectors[:, ::-1][:, :num_axes]
    return np.pad(axes, [(0, 0), (0, num_axes - axes.shape[1])])


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to `dim` dimensions."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = sizes.cumsum() - sizes
    # Scale by a power of two, which is exact and keeps the squares from overflowing or underflowing.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(abs(values), starts))[1].repeat(sizes)
    )
    values /= np.sqrt(np.add.reduceat(values**2, starts)).repeat(sizes)
    if (sizes == dim).all():
        return values.reshape(-1, dim)
    in_bounds = np.arange(dim) < sizes[:, None]
    return np.where(
        in_bounds, values[np.where(in_bounds, starts[:, None] + np.arange(dim), 0)], 0
    )


def _assign_grid_blocks(
    df: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the vectors with their projected `point`, grid order `position` and `block`, and the block count."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        points = _normalize_vectors(vectors, len(axes)) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * axes.shape[1], points.ravel()
        )

    cells = transform("point", lambda coordinate: floor(coordinate / epsilon))
    sorted_df = df.select(
        "node", "copies", "vector", project("vector").alias("point")
    ).orderBy(cells, "point")
    index_in_partition = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    sorted_df = stage(
        sorted_df.withColumns(
            {"part": spark_partition_id(), "position": index_in_partition}
        )
    )

    row_counts = dict(sorted_df.groupBy("part").count().collect())
    offsets = list(
        accumulate(
            (
                row_counts.get(partition, 0)
                for partition in range(max(row_counts, default=0) + 1)
            ),
            initial=0,
        )
    )
    position = lit(np.array(offsets, np.int64))[col("part")] + col("position")
    sorted_df = sorted_df.withColumns(
        {"position": position, "block": floor(position / block_rows)}
    ).drop("part")
    return sorted_df, math.ceil(offsets[-1] / block_rows)


def _find_candidate_block_pairs(
    sorted_df: DataFrame, num_blocks: int, num_axes: int, reach: float
) -> DataFrame:
    """Return block pairs (left <= right) whose bounding boxes are within squared distance `reach` at every level."""

    def merge_boxes(boxes: DataFrame, group_size: int) -> DataFrame:
        return boxes.groupBy(floor(col("block") / group_size).alias("block")).agg(
            array(*[F.min(col("low")[axis]) for axis in range(num_axes)]).alias("low"),
            array(*[F.max(col("high")[axis]) for axis in range(num_axes)]).alias(
                "high"
            ),
        )

    gap_template = "pow(greatest(left_low[{0}] - right_high[{0}], right_low[{0}] - left_high[{0}], 0), 2)"
    distance_sq = expr(" + ".join(map(gap_template.format, range(num_axes))))
    boxes = stage(
        merge_boxes(sorted_df.selectExpr("block", "point AS low", "point AS high"), 1)
    )
    pairs = sorted_df.sparkSession.range(1).selectExpr("id AS left", "id AS right")
    for level in reversed(range(math.ceil(math.log(num_blocks + 2, _FAN_OUT)))):
        intervals = merge_boxes(boxes, _FAN_OUT**level) if level else boxes
        for side in TILE_KEY:
            child_ids = sequence(col(side) * _FAN_OUT, (col(side) + 1) * _FAN_OUT - 1)
            pairs = pairs.withColumn(side, explode(child_ids))
            pairs = pairs.join(
                intervals.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        pairs = stage(
            pairs.where(expr("left <= right") & (distance_sq <= reach)).select(
                *TILE_KEY
            )
        )
    return pairs


def _join_tile(tile: pa.Table, threshold: float, reach: float) -> pa.Table:
    """Count the links between the two blocks in `tile`, or within the block if it has only one."""
    tile = tile.sort_by("position")
    dims = pc.list_value_length(tile["vector"]).to_numpy()
    last_block = tile["block"][-1].as_py()
    is_self_join = tile["block"][0].as_py() == last_block
    link_counts = []
    for dim in np.unique(dims):
        (batch,) = tile.filter(dims == dim).combine_chunks().to_batches()
        vectors = _normalize_vectors(batch["vector"], dim)
        counter = LinkCounter(batch)
        points = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
        right = range(
            np.searchsorted(batch["block"].to_numpy(), last_block), len(batch)
        )
        for a, b in find_candidate_intervals(
            points, right if is_self_join else range(right.start), right, reach
        ):
            is_linked = (
                vectors[a.start : a.stop] @ vectors[b.start : b.stop].T >= threshold
            )
            if is_linked.any():
                indices_a, indices_b = np.nonzero(
                    np.triu(is_linked, 1) if a == b else is_linked
                )
                counter.add(a.start + indices_a, b.start + indices_b)
        link_counts.append(counter.rows())
    return pa.Table.from_batches(link_counts)


def find_candidate_intervals(
    points: np.ndarray,
    left: range,
    right: range,
    reach: float,
    leaf_rows: int = _LEAF_ROWS,
) -> Iterator[tuple[range, range]]:
    """Bisect two equal or disjoint intervals into leaf pairs with bounding boxes within squared distance `reach`."""

    @cache
    def get_bounding_box(interval: range) -> tuple[np.ndarray, np.ndarray]:
        interval_points = points[interval.start : interval.stop]
        return interval_points.min(axis=0), interval_points.max(axis=0)

    def split_interval(interval: range) -> list[range]:
        middle = len(interval) // 2
        return (
            [interval[:middle], interval[middle:]]
            if len(interval) > leaf_rows
            else [interval]
        )

    def join_intervals(a: range, b: range) -> Iterator[tuple[range, range]]:
        (low_a, high_a), (low_b, high_b) = get_bounding_box(a), get_bounding_box(b)
        if (np.maximum(low_a - high_b, low_b - high_a).clip(0) ** 2).sum() > reach:
            return
        if max(len(a), len(b)) <= leaf_rows:
            yield a, b
            return
        for child_a in split_interval(a):
            for child_b in split_interval(b):
                if child_a.start <= child_b.start:
                    yield from join_intervals(child_a, child_b)

    if left and right:
        yield from join_intervals(left, right)
