"""Mix sources to target weights by upsampling and downsampling documents, using only built-in Spark functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from forecourt.functions.base import recode
from forecourt.llm.frames import (
    WORD_PATTERN,
    NormalizedInput,
    repartition_if_small,
    stage,
)
from forecourt.operators.ordered import (
    with_row_numbers,
    aggregate_preceding_rows,
    total,
)

Weights = Mapping[str | None, float] | Sequence[float]

_RANDOM_RANGE = 1 << 53


def compute_source_targets(
    sizes_df: DataFrame, weights: Weights, budget: float, max_repeats: float
) -> DataFrame:
    """Aggregate (source, size) rows into one row per source with its `source_size`, `weight` and `target`.

    Each target is min(scale * weight, max_repeats * source_size), with the scale chosen so that the targets sum
    to the budget. This water-filling solution is equivalent to iteratively redistributing the excess from
    capped sources.
    """
    sources_df = stage(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources_df = _with_weights(sources_df, weights).withColumn(
        "most", col("source_size") * float(max_repeats)
    )

    # Sources reach their cap in order of most / weight. For each source, assuming only the preceding sources are
    # capped gives a lower bound on the scale, and that bound is exact for one of them.
    cumulative_df = aggregate_preceding_rows(
        sources_df.where("weight > 0"),
        [],
        [col("most") / col("weight"), "source"],
        full_size=total("most"),
        full_weight=total("weight"),
    )
    total_size, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    remaining_budget = budget * (total_size or 0) - coalesce("full_size", lit(0.0))
    remaining_weight = (total_weight or 0) - coalesce("full_weight", lit(0.0))
    scale = (
        cumulative_df.agg(
            F.max(try_divide(remaining_budget, remaining_weight))
        ).first()[0]
        or 0.0
    )
    return sources_df.select(
        "source",
        "source_size",
        "weight",
        least("most", scale * col("weight")).alias("target"),
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute each document's copy count, allocating `budget` times the total word count to sources by weight.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a list assigned round-robin
    to the sources in code point order, nulls last. Each source's target is capped at `max_repeats` times its
    size. The excess is redistributed to the other sources, or left unused once all are capped. A source's
    sampling rate is its target divided by its size. Each document gets floor(rate) copies, plus one more with
    probability equal to the fractional part. Sampling uses a hash of `seed`, the id and the text, so it is
    deterministic across runs.

    Adds `size` (word count), `source_size`, `target` and `copies`. Null is treated as a separate source. Null or
    empty text has size 0, and a source with no words is not sampled. Duplicate rows are each counted and
    sampled, using the same random value. Empty input returns no rows.
    """
    normalized = NormalizedInput(documents)
    text = normalized.text(text_column)
    df = repartition_if_small(normalized.rows).withColumns(
        {
            "source": normalized[source_column],
            "size": regexp_count(text, lit(WORD_PATTERN)).cast("long"),
        }
    )
    # Staging gives Spark the table's size, so it broadcasts a small table and otherwise splits skewed join partitions.
    targets_df = stage(
        compute_source_targets(df, weights, budget, max_repeats).withColumnRenamed(
            "source", "of_source"
        )
    )
    df = df.join(targets_df, col("source").eqNullSafe(col("of_source")), "left")

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    random_value = (
        pmod(xxhash64(lit(seed), normalized[id_column], text), lit(_RANDOM_RANGE))
        / _RANDOM_RANGE
    )
    copies = floor(rate) + (random_value < rate - floor(rate)).cast("long")
    return normalized.with_results(
        df,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=copies,
    )


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Build the mixed dataset by repeating each `plan_mix` row `copies` times, with a zero-based `copy` index."""
    plan = NormalizedInput(plan_mix(documents, weights, **options))
    copies = posexplode(array_repeat(lit(True), plan["copies"].cast("int")))
    return plan.with_results(
        plan.rows.select("*", copies.alias("copy", "taken")), copy=col("copy")
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        return sources_df.withColumn("weight", _lookup_weight(weights))
    weight_idx = ((col("row_no") - 1) % len(values)).cast("int")
    numbered_df = with_row_numbers(sources_df, [], [isnull("source"), "source"])
    return numbered_df.withColumn(
        "weight", lit([float(value) for value in values])[weight_idx]
    )


def _lookup_weight(weights: Mapping[str | None, float]) -> Column:
    source_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    null_source_weight = when(isnull("source"), float(weights.get(None, 0)))
    return coalesce(
        null_source_weight,
        *([recode("source", source_weights)] if source_weights else []),
        lit(0.0)
    )
