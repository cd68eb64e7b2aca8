"""Document fingerprints as bottom-k sketches, using only built-in Spark functions.

A sketch is the sorted array of the k smallest 64-bit hashes of a text's word shingles (Broder, "On the
resemblance and containment of documents", 1997). It is a uniform sample of the shingles, and sketches can
be merged to get the sketch of a union. With fewer than k shingles it holds them all, so estimates are
exact. Sketches are comparable only if they were built with the same k and shingle length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    dense_rank,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from forecourt.functions.base import ColumnOrName, to_column, let
from forecourt.llm.frames import WORD_PATTERN, NormalizedInput

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_SHINGLES_PER_PART = 4096
_MAX_HASH = (1 << 63) - 1


def compute_sketch(
    text: ColumnOrName, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a full text. Long texts are processed in chunks to bound the size of each sort."""

    def sketch_words(word_hashes: Column) -> Column:
        num_shingles = greatest(size(word_hashes) - shingle_words + 1, lit(1))

        def hash_shingles(chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + _SHINGLES_PER_PART, num_shingles) - 1
            )
            return transform(
                starts,
                lambda start: xxhash64(
                    *[get(word_hashes, start + i) for i in range(shingle_words)]
                ),
            )

        chunk_starts = sequence(lit(0), num_shingles - 1, lit(_SHINGLES_PER_PART))
        empty_sketch = array().cast("array<long>")
        merged = aggregate(
            chunk_starts,
            empty_sketch,
            lambda acc, start: merge(acc, hash_shingles(start), k),
        )
        return when(size(word_hashes) > 0, merged).otherwise(empty_sketch)

    words = regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)
    return let(transform(words, lambda word: xxhash64(word)), sketch_words)


def merge(a: ColumnOrName, b: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets."""
    return F.slice(sort_array(array_union(a, b)), 1, k)


def merge_sketches_by_group(
    df: DataFrame,
    by: Sequence[str],
    k: int = SKETCH_SIZE,
    sketch_column: str = "sketch",
) -> DataFrame:
    """Return one merged `sketch` per group, e.g. per source. Each task emits at most k hashes per group."""
    normalized = NormalizedInput(df)
    group_keys = [f"group{index}" for index in range(len(by))]
    hashes_df = normalized.rows.select(
        *[normalized[name] for name in by], explode_outer(normalized[sketch_column])
    )
    rank = dense_rank().over(
        Window.partitionBy(*group_keys).orderBy(asc_nulls_last("hash"))
    )
    bottom_k_df = (
        hashes_df.toDF(*group_keys, "hash")
        .distinct()
        .withColumn("place", rank)
        .where(col("place") <= k)
    )
    return (
        bottom_k_df.groupBy(*group_keys)
        .agg(sort_array(collect_list("hash")))
        .toDF(*by, "sketch")
    )


def estimate_jaccard(a: ColumnOrName, b: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches; return 1 if both are empty."""
    union_size = _count_hashes_up_to(
        array_union(a, b), least(_sampling_threshold(a, k), _sampling_threshold(b, k))
    )
    return coalesce(try_divide(size(array_intersect(a, b)), union_size), lit(1.0))


def estimate_containment(
    a: ColumnOrName, b: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in `a` that are also in `b`; return 1 if `a` is empty.

    The result is null if `b` is so much larger that every hash in `a` is above its sampling threshold.
    """
    containment = try_divide(
        size(array_intersect(a, b)),
        _count_hashes_up_to(to_column(a), _sampling_threshold(b, k)),
    )
    return when(size(a) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(sketch: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles (Beyer et al., 2007), with a relative error of about 1 / sqrt(k)."""
    sampling_rate = (_sampling_threshold(sketch, k).cast("double") + 2.0**63) / 2.0**64
    return when(size(sketch) < k, size(sketch).cast("double")).otherwise(
        try_divide(lit(k - 1), sampling_rate)
    )


def to_fingerprint(sketch: ColumnOrName) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def from_fingerprint(fingerprint: ColumnOrName) -> Column:
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, -10).cast("long"))


def fingerprint_documents(
    documents: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add each text's `sketch`, its serialized `fingerprint` and its estimated `n_shingles`.

    No shuffle is needed, and texts are never truncated. Texts with the same words, including duplicate rows,
    get the same fingerprint. Text shorter than a shingle counts as one shingle; null text or text with
    no words gets an empty sketch and fingerprint. Empty input returns no rows.
    """
    normalized = NormalizedInput(documents)
    return normalized.with_results(
        normalized.rows.withColumn(
            "sketch", compute_sketch(normalized.text(text_column), k, shingle_words)
        ),
        sketch=col("sketch"),
        fingerprint=to_fingerprint("sketch"),
        n_shingles=estimate_distinct_shingles("sketch", k),
    )


def _sampling_threshold(sketch: ColumnOrName, k: int) -> Column:
    """Return the hash value up to which the sketch contains every shingle hash of its text."""
    return coalesce(get(sketch, k - 1), lit(_MAX_HASH))


def _count_hashes_up_to(hashes: Column, threshold: Column) -> Column:
    return let(
        threshold,
        lambda max_hash: size(F.filter(hashes, lambda value: value <= max_hash)),
    )
