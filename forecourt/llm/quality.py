"""Quality classifier that ranks texts with a Bradley-Terry model and thresholds at a corpus quantile.

A text's strength is a linear function of its features, and one text is preferred to another with
probability sigmoid(difference of strengths). Preferences only determine the ranking, so the threshold
is chosen afterwards from the fraction of the corpus to reject.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
)

from forecourt.llm import arrays
from forecourt.llm.frames import NormalizedInput, repartition_if_small, stage
from forecourt.llm.text_features import text_features

MAX_EXAMPLES = 20_000
MAX_PAIRS = 80_000

# The strength histogram has at most 2 * _MAX_STRENGTH * _BINS_PER_UNIT + 1 bins.
_BINS_PER_UNIT = 256
_MAX_STRENGTH = 128
_PAIR_BATCH_SIZE = 8192


@dataclass(frozen=True)
class Ranker:
    """Linear model over `text_features`. With no weights, every text has a strength of 0."""

    weights: tuple[float, ...] = ()

    def strength(self, text: Column) -> Column:
        weights = np.array(self.weights)

        @arrow_udf("double")
        def strength_udf(texts: pa.Array) -> pa.Array:
            return arrays.map_in_slices(
                lambda batch: pa.array((text_features(batch) * weights).sum(axis=1)),
                texts,
            )

        return strength_udf(coalesce(text, lit(""))) if self.weights else lit(0.0)


def preferences_from_labels(
    labels: DataFrame, max_examples: int = MAX_EXAMPLES, pairs_per_example: int = 4
) -> DataFrame:
    """Build (winner, loser) pairs of positive and negative documents from labels with `doc_id` and `quality` (1 or 0).

    At most `max_examples` labels are sampled by id hash, up to half from each class. Each example in the majority
    class appears in `pairs_per_example` pairs. Labels with a null or any other value are ignored.
    """

    def sample_ids(quality: int) -> np.ndarray:
        ids_df = (
            labels.where(col("quality") == quality)
            .select(col("doc_id").cast("long"))
            .dropna()
            .distinct()
        )
        return (
            ids_df.orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_examples // 2)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    positives = sample_ids(1)
    negatives = sample_ids(0)
    num_pairs = (
        pairs_per_example * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    losers = np.random.default_rng(0).permutation(np.resize(negatives, num_pairs))
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": np.resize(positives, num_pairs), "loser": losers})
    )


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    penalty: float = 1e-4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Ranker:
    """Fit a ranker to (winner, loser) id pairs, using logistic loss on their feature differences.

    At most `max_pairs` pairs are sampled by hash, and only their documents' features are collected to the driver.
    Pairs that reference an unknown document are ignored. If several texts share an id, only one is used.
    """
    pairs = preferences.selectExpr(
        "bigint(winner) AS winner", "bigint(loser) AS loser"
    ).dropna()
    pairs = (
        pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser")
        .limit(max_pairs)
        .toArrow()
    )
    pairs = np.array([pairs["winner"].to_numpy(), pairs["loser"].to_numpy()])
    sampled_ids_df = documents.sparkSession.createDataFrame(
        pa.table({"id": np.unique(pairs)})
    )

    @arrow_udf("binary")
    def features_udf(texts: pa.Array) -> pa.Array:
        return arrays.map_in_slices(_extract_packed_features, texts)

    normalized = NormalizedInput(documents)
    texts_df = normalized.rows.select(
        normalized[id_column].cast("long").alias("id"),
        normalized.text(text_column).alias("text"),
    )
    examples = repartition_if_small(texts_df).join(
        broadcast(sampled_ids_df), "id", "left_semi"
    )
    examples = (
        examples.groupBy("id")
        .agg(F.min(features_udf("text")).alias("features"))
        .toArrow()
        .sort_by("id")
    )
    ids = examples["id"].to_numpy()
    winners, losers = np.searchsorted(ids, pairs[:, np.isin(pairs, ids).all(axis=0)])
    if not len(winners):
        return Ranker()
    features = (
        arrays.strings_to_buffers(examples["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(len(ids), -1)
    )
    return Ranker(tuple(fit_bradley_terry(features, winners, losers, penalty).tolist()))


def fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean pairwise logistic loss plus penalty / 2 * |weights|^2 using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        strengths = features @ weights
        return (
            np.logaddexp(0, strengths[losers] - strengths[winners]).mean()
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for start in range(0, len(winners), _PAIR_BATCH_SIZE):
            diffs = (
                features[winners[start : start + _PAIR_BATCH_SIZE]]
                - features[losers[start : start + _PAIR_BATCH_SIZE]]
            )
            error_probs = np.exp(-np.logaddexp(0, diffs @ weights))
            weighted_diffs = diffs * np.sqrt(error_probs * (1 - error_probs))[:, None]
            gradient -= error_probs @ diffs / len(winners)
            hessian += weighted_diffs.T @ weighted_diffs / len(winners)
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def classify_quality(
    documents: DataFrame,
    ranker: Ranker,
    reject: float | DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score the full text of each document and reject the lowest-scoring fraction of the corpus.

    `reject` is either that fraction or a DataFrame of labels (`doc_id`, `quality`) used to choose the most accurate
    one. The threshold is a quantile of the exact histogram of all document strengths. Adds `strength`, `score` (the
    probability of being preferred to a text at the threshold) and `predicted` (1 if score >= 0.5, else 0).

    Only the text is scored, and null text is treated as empty. Texts of equal strength always get the same
    prediction, so duplicate rows agree and ties at the quantile pass. If no labels are usable, nothing is
    rejected. Empty input returns no rows.
    """
    normalized = NormalizedInput(documents)
    scored_df = stage(
        repartition_if_small(normalized.rows).withColumn(
            "strength", ranker.strength(normalized.text(text_column))
        )
    )
    clipped = greatest(least("strength", lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))
    binned_df = scored_df.select(
        normalized[id_column].alias("doc_id"),
        floor(clipped * _BINS_PER_UNIT).alias("bin"),
    )
    histogram = _StrengthHistogram(
        binned_df.groupBy("bin").count().toArrow().sort_by("bin")
    )
    if isinstance(reject, DataFrame):
        reject = histogram.best_share(
            binned_df.join(reject.select("doc_id", "quality"), "doc_id")
        )
    score = 1 / (1 + exp(histogram.quantile(reject) - clipped))
    return normalized.with_results(
        scored_df,
        strength=col("strength"),
        score=score,
        predicted=(score >= 0.5).cast("int"),
    )


class _StrengthHistogram:
    """Histogram of corpus strengths. A threshold can fall before the first bin, between bins or after the last."""

    def __init__(self, counts: pa.Table):
        self._bins = counts["bin"].to_numpy()
        cumulative_counts = arrays.sizes_to_offsets(counts["count"].to_numpy())
        self._shares = cumulative_counts / max(cumulative_counts[-1], 1)

    def quantile(self, fraction: float) -> float:
        """Return the strength midway between the bottom `fraction` (rounded down to whole bins) and the rest."""
        if not 0 <= fraction <= 1:
            raise ValueError("the share to reject must be from 0 to 1")
        edges = (
            np.concatenate([self._bins[:1] - 1, self._bins, self._bins[-1:] + 1])
            if len(self._bins)
            else [0, 0]
        )
        split_index = np.searchsorted(self._shares, fraction, "right") - 1
        return (
            float(edges[split_index] + 1 + edges[split_index + 1]) / 2 / _BINS_PER_UNIT
        )

    def best_share(self, labelled_df: DataFrame) -> float:
        """Return the rejection fraction below 1 with the fewest errors, breaking ties by the widest strength gap."""
        gain = count_if(col("quality") == 0) - count_if(col("quality") == 1)
        gain_by_bin = labelled_df.groupBy("bin").agg(gain.alias("gain")).toArrow()
        gains = np.zeros(len(self._bins), np.int64)
        gains[np.searchsorted(self._bins, gain_by_bin["bin"].to_numpy())] = gain_by_bin[
            "gain"
        ].to_numpy()
        split_gains = gains.cumsum()[:-1]
        if split_gains.max(initial=0) <= 0:
            return 0.0
        return float(
            self._shares[1 + np.lexsort([np.diff(self._bins), split_gains])[-1]]
        )


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    features = text_features(texts).astype(np.float32, order="C")
    return arrays.buffers_to_strings(
        features, np.arange(len(texts) + 1) * features[:1].nbytes
    ).cast(pa.binary())
