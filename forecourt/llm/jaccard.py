"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

A document's signature holds the minimum n-gram hash for each of many hash functions. The probability that
two signatures match at a given position equals the documents' similarity. Documents that match on an entire
band become candidates, and each candidate pair is then verified against its full n-gram sets.
"""

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from forecourt.llm import arrays
from forecourt.llm.frames import (
    DOCUMENT_KEY,
    NormalizedInput,
    text_digest,
    repartition_if_small,
)
from forecourt.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    dedup_by_digest,
    assign_duplicate_classes,
)
from forecourt.llm.tiles import compare_tiles, route_to_tiles, weight_in_rows
from forecourt.operators.dedupe import first_per_key

_CACHE_CHUNK_BYTES = 1 << 18
_NGRAMS_PER_MATMUL = 4096


class Banding(NamedTuple):
    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 192
    ) -> "Banding":
        """Choose the longest bands (fewest false positives) that achieve `recall` within `max_hashes`.

        If even single-row bands need more hashes, `recall` takes priority over `max_hashes`.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        best = None
        for rows in range(1, max_hashes + 1):
            bands = (
                1
                if threshold == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            )
            if best and bands * rows > max_hashes:
                break
            best = cls(bands, rows)
        return best

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class _NGrams:
    """The n-grams of a batch of texts, stored as half-open word index ranges [`firsts`, `ends`).

    A text with fewer than n words, including an empty one, is treated as a single n-gram.
    """

    def __init__(self, texts: pa.Array, n: int):
        self.n, (self.data, offsets) = n, arrays.normalize_whitespace(texts)
        self.bounds = arrays.find_word_offsets(self.data)
        word_offsets = np.searchsorted(self.bounds, offsets)
        self.counts = np.maximum(np.diff(word_offsets) - n + 1, 1)
        self.firsts = arrays.concat_ranges(word_offsets[:-1], self.counts)
        self.ends = np.minimum(self.firsts + n, word_offsets[1:].repeat(self.counts))

    def hashes(self) -> np.ndarray:
        word_hashes = np.append(
            arrays.hash_strings(self.data, self.bounds), np.zeros(self.n, np.uint64)
        )
        hashes = np.zeros(len(self.firsts), np.uint64)
        for pos, multiplier in enumerate(arrays.mix64(np.arange(self.n)) | 1):
            hashes += (
                word_hashes[pos:][self.firsts]
                * multiplier
                * (self.firsts + pos < self.ends)
            )
        return arrays.mix64(hashes).astype(np.uint32)

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (text index, n-gram code) pairs as two arrays. Codes are collision-free."""
        starts = self.bounds[self.firsts]
        codes = arrays.factorize_strings(
            arrays.make_binary_views(self.data, starts, self.bounds[self.ends] - starts)
        )
        pairs = np.sort(np.arange(len(self.counts)).repeat(self.counts) << 32 | codes)
        pairs = pairs[arrays.find_run_bounds(pairs)[:-1]]
        return pairs >> 32, pairs & 0xFFFFFFFF


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    gram_words: int = 5,
    recall: float = 0.99999,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 768,
) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    Adds `n_links` (the number of other rows linked directly) and `class_id` (the smallest id in the row's
    connected component, including its own). Pairs below the threshold are never linked. Pairs at the threshold
    are found with probability `recall`, and more similar pairs with higher probability. Identical texts are
    compared once. Pairs in a large cluster are counted in tiles of `block_rows` documents per side, without
    materializing the full pair list.

    The full text is split into words on ASCII whitespace, and words are compared verbatim. A text shorter than
    one n-gram is linked only to texts with the same words, so null and empty texts form one class. Duplicate
    rows are linked to each other. Null ids are ignored when choosing `class_id`, which is null only if every id
    in the class is null. Empty input returns no rows.
    """
    normalized = NormalizedInput(documents)
    banding = Banding.for_recall(threshold, recall)
    text = normalized.text(text_column)
    df = normalized.rows.withColumn("digest", text_digest(text))

    @arrow_udf("array<long>")
    def band_hashes(texts: pa.Array) -> pa.Array:
        return arrays.map_in_slices(
            lambda chunk: _compute_band_hashes(_NGrams(chunk, gram_words), banding),
            texts,
        )

    weight = weight_in_rows(octet_length(text), block_rows)
    hashed_df = repartition_if_small(df).withColumns(
        {"id": normalized[id_column], "keys": band_hashes(text), "weight": weight}
    )
    deduped_df = dedup_by_digest(hashed_df, "keys", "weight")

    # Fetch each text from its first document, so the join doesn't shuffle all its duplicates to one partition.
    lookup_df = deduped_df.join(
        route_to_tiles(deduped_df, block_rows), "node"
    ).withColumn("holder", xxhash64("first_id"))
    texts_df = df.select(
        xxhash64(normalized[id_column]).alias("holder"), "digest", text.alias("text")
    )
    candidates_df = lookup_df.join(texts_df, ["holder", "digest"]).dropDuplicates(
        ["holder", "digest"]
    )
    routed_df = candidates_df.select("tiles", "node", "copies", "keys", "text")
    link_counts_df = compare_tiles(
        routed_df,
        partial(_verify_candidates, threshold, gram_words),
        LINK_COUNTS_SCHEMA,
    )
    return normalized.with_results(
        df.join(assign_duplicate_classes(deduped_df, link_counts_df), "digest", "left"),
        n_links=coalesce("n_links", lit(0)),
        class_id=coalesce("class_id", normalized[id_column]),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options
) -> DataFrame:
    """Keep the row with the smallest id (nulls first) in each duplicate class found by `jaccard_join`.

    Ties between rows with the same id and text are broken by the remaining columns.
    """
    normalized = NormalizedInput(documents)
    df = normalized.keyed(id_column, text_column)
    keyed_df = df.select(
        struct(*DOCUMENT_KEY).alias("key"), normalized[text_column].alias("text")
    )
    canonical_keys_df = (
        jaccard_join(keyed_df, id_column="key", **options)
        .where("key = class_id")
        .select("key.*")
        .distinct()
    )
    tiebreaker = to_json(
        struct(*[name for name in df.columns if name != normalized.name(text_column)])
    )
    return normalized.with_results(
        first_per_key(df, DOCUMENT_KEY, [tiebreaker]).join(
            canonical_keys_df, DOCUMENT_KEY, "left_semi"
        )
    )


def _compute_band_hashes(ngrams: _NGrams, banding: Banding) -> pa.Array:
    hashes = ngrams.hashes()
    offsets = arrays.sizes_to_offsets(ngrams.counts)
    multipliers = arrays.mix64(np.arange(banding.bands * banding.rows)) | 1
    signatures = np.empty((len(multipliers), len(ngrams.counts)), np.uint32)
    for chunk in arrays.slice_by_size(
        ngrams.counts * hashes.itemsize, _CACHE_CHUNK_BYTES
    ):
        chunk_hashes = hashes[offsets[chunk.start] : offsets[chunk.stop]]
        starts = offsets[chunk] - offsets[chunk.start]
        for minhashes, multiplier in zip(signatures, multipliers.astype(np.uint32)):
            np.minimum.reduceat(chunk_hashes * multiplier, starts, out=minhashes[chunk])
    keys = (
        arrays.mix64(signatures + multipliers[:, None])
        .reshape(*banding, len(ngrams.counts))
        .sum(axis=1)
    )
    return pa.ListArray.from_arrays(
        np.arange(len(ngrams.counts) + 1) * banding.bands, keys.T.ravel().view(np.int64)
    )


def _verify_candidates(
    threshold: float, gram_words: int, tiles: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    text_indices, codes = _NGrams(tiles["text"], gram_words).sets()
    offsets = np.searchsorted(text_indices, np.arange(len(tiles) + 1))
    sizes = np.diff(offsets)
    on_left = tiles["on_left"].to_numpy(False)
    keys = tiles["keys"].flatten().to_numpy().reshape(len(tiles), -1)
    is_diagonal = tiles["left"].to_numpy() == tiles["right"].to_numpy()
    link_counter = LinkCounter(tiles)
    for start, end in pairwise(bounds.tolist()):
        row_indices = np.arange(start, end)
        ngram_slice = slice(offsets[start], offsets[end])
        left = row_indices[on_left[start:end]]
        right = row_indices[~on_left[start:end]]
        is_candidate, right = (
            (left[:, None] < left, left) if is_diagonal[start] else (True, right)
        )
        is_candidate = is_candidate & (keys[left, None] == keys[right]).any(axis=2)
        overlap = _count_common_ngrams(
            text_indices[ngram_slice] - start,
            codes[ngram_slice],
            left - start,
            right - start,
        )
        a, b = np.nonzero(
            is_candidate
            & (overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold)
        )
        link_counter.add(left[a], right[b])
    return link_counter.rows()


def _count_common_ngrams(
    text_indices: np.ndarray, codes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each (left, right) pair of texts by multiplying incidence matrices."""
    order = np.argsort(codes)
    doc_freqs = np.diff(arrays.find_run_bounds(codes[order]))
    postings = text_indices[order][(doc_freqs > 1).repeat(doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = arrays.sizes_to_offsets(doc_freqs)
    overlap = np.zeros((len(left), len(right)))
    for start in range(0, len(doc_freqs), _NGRAMS_PER_MATMUL):
        counts = doc_freqs[start : start + _NGRAMS_PER_MATMUL]
        incidence = np.zeros((text_indices[-1] + 1, len(counts)), np.float32)
        incidence[
            postings[offsets[start] : offsets[start + len(counts)]],
            np.arange(len(counts)).repeat(counts),
        ] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap
