"""Remove duplicate and near-duplicate lines across a corpus, using a partition-based edit distance join.

If a line is split into k + 1 segments, k edits leave at least one segment unchanged (Li et al., "Pass-Join",
2011). Moreover, some unchanged segment has no more edits before it than segments before it, and likewise
after it. Each line therefore indexes its own segments and probes with the few substrings that could match a
segment of an equally long or slightly shorter line. Lines in the same length bucket are segmented the same
way, so one probe covers every length in the bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from forecourt.functions.base import let
from forecourt.llm import arrays
from forecourt.llm.edit_distance import within_edit_distance
from forecourt.llm.frames import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    NormalizedInput,
    text_digest,
    repartition_if_small,
    stage,
)
from forecourt.llm.tiles import compare_tiles, route_to_tiles, weight_in_rows

_LENGTH_BUCKET_WIDTH = 16
_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class _LineSegmenter:
    """Builds join keys by splitting lines of at least `min_chars` characters into `max_edits` + 1 segments."""

    max_edits: int
    min_chars: int

    def keys(self, line: Column, length: Column) -> Column:
        """Return a line's probe keys. The leading keys, one per segment, are also its index keys."""
        bucket = self._length_class(length)
        lower_bucket = self._length_class(length - self.max_edits)
        needs_lower_bucket = (lower_bucket < bucket) & (lower_bucket >= self.min_chars)
        keys = when(
            needs_lower_bucket,
            array(
                *self._probes(line, length, bucket),
                *self._probes(line, length, lower_bucket)
            ),
        )
        return keys.when(
            length >= self.min_chars, array(*self._probes(line, length, bucket))
        )

    def _length_class(self, length: Column) -> Column:
        """Return the lower bound of the length bucket that contains `length`."""
        return length - pmod(
            length - self.min_chars, lit(max(_LENGTH_BUCKET_WIDTH, self.max_edits))
        )

    def _probes(
        self, line: Column, length: Column, length_bucket: Column
    ) -> list[Column]:
        """Build one bucket's probe keys, anchoring leading segments to the line's start and the rest to its end."""
        n_segments = self.max_edits + 1
        segment_length = (length_bucket / n_segments).cast("int")
        max_shifts = [
            min(segment, self.max_edits - segment) for segment in range(n_segments)
        ]
        positions = [
            (segment, shift)
            for segment in range(n_segments)
            for shift in range(-max_shifts[segment], max_shifts[segment] + 1)
        ]
        keys = []
        for segment, shift in sorted(positions, key=lambda position: position[1] != 0):
            start = (
                segment * segment_length
                if 2 * segment < n_segments
                else length - (n_segments - segment) * segment_length
            )
            keys.append(
                xxhash64(
                    length_bucket,
                    lit(segment),
                    substring(line, start + shift + 1, segment_length),
                )
            )
        return keys


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_chars: int = 30,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 1024,
) -> DataFrame:
    """Remove each line that duplicates an earlier line in the corpus or is within `max_edits` edits of one.

    Lines are ordered by document id, then by position in the document. Text is split on line feeds, edit
    distance is measured in code points, and lines are compared against the original input, including removed
    lines. Fuzzy matching applies only when both lines have at least `min_chars` characters, since any two very
    short lines are similar. Blank lines are always kept. Identical lines are deduplicated before the join, and
    lines that share a segment are compared in tiles of `block_rows` lines per side.

    Adds `n_lines` and `n_removed` (both excluding blank lines), and `kept_text`.

    Null text is treated as empty, and there is no limit on text or line length. Null ids sort first, and
    different texts with the same id are ordered by hash. Duplicate input rows count as one document and get
    the same result. Empty input returns no rows.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    normalized = NormalizedInput(documents)
    df = normalized.keyed(id_column, text_column)
    lines = split(normalized.text(text_column), "\n")
    deduped_df = _find_first_occurrences(
        df, lines, _LineSegmenter(max_edits, min_chars)
    )

    routes_df = route_to_tiles(
        deduped_df.withColumn("weight", weight_in_rows(col("length"), block_rows)),
        block_rows,
    )
    candidates_df = _fetch_line_text(
        stage(deduped_df.join(routes_df, "node")), df, lines
    )
    near_duplicates_df = stage(
        compare_tiles(
            candidates_df, partial(_find_near_duplicate_lines, max_edits), "node long"
        )
    )

    retained_df = (
        deduped_df.join(near_duplicates_df, "node", "left_anti")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("line_no").alias("kept"))
    )
    df = df.join(stage(retained_df), DOCUMENT_KEY, "left")
    df = df.withColumns(
        {"lines": lines, "kept": coalesce("kept", array().cast("array<int>"))}
    )
    df = df.withColumn(
        "blank",
        array_compact(transform("lines", lambda line, i: when(_is_blank(line), i))),
    )
    output_indices = sort_array(concat("kept", "blank"))
    return normalized.with_results(
        df,
        n_lines=(size("lines") - size("blank")).cast("long"),
        n_removed=(size("lines") - size("blank") - size("kept")).cast("long"),
        kept_text=let(
            col("lines"),
            lambda texts: array_join(
                transform(output_indices, lambda i: texts[i]), "\n"
            ),
        ),
    )


def _is_blank(line: Column) -> Column:
    return ~line.rlike(WORD_PATTERN)


def _find_first_occurrences(
    df: DataFrame, lines: Column, segmenter: _LineSegmenter
) -> DataFrame:
    """Return each distinct non-blank line's `node` id, first location, `length` and `keys`, without its text."""
    line, length = col("line"), col("length")
    occurrences_df = repartition_if_small(df).select(
        *DOCUMENT_KEY, posexplode(lines).alias("line_no", "line")
    )
    occurrences_df = occurrences_df.where(~_is_blank(line)).withColumn(
        "length", F.length(line)
    )
    by_digest = occurrences_df.select(
        text_digest(line).alias("digest"),
        struct(
            *DOCUMENT_KEY, "line_no", length, segmenter.keys(line, length).alias("keys")
        ).alias("occurrence"),
    ).groupBy("digest")
    deduped_df = by_digest.agg(F.min("occurrence").alias("first")).select("first.*")
    return stage(deduped_df.withColumn("node", monotonically_increasing_id()))


def _fetch_line_text(
    locations_df: DataFrame, documents: DataFrame, lines: Column
) -> DataFrame:
    """Fetch the `text` of the lines at the given locations, splitting each document once."""
    line_ref = struct("node", "line_no", "keys", "tiles")
    lookup_df = locations_df.groupBy(*DOCUMENT_KEY).agg(
        collect_list(line_ref).alias("wanted")
    )
    lines_with_text = let(
        lines,
        lambda texts: transform(
            "wanted", lambda line: line.withField("text", texts[line.line_no])
        ),
    )
    return (
        documents.join(lookup_df, DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, inline(lines_with_text))
    )


def _find_near_duplicate_lines(
    max_edits: int, tiles: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Return the node ids of lines within `max_edits` edits of an earlier line in the same tile."""
    lines = tiles["text"].to_pylist()
    lengths, parities = _lengths_and_parities(lines)
    ranks = np.argsort(
        np.lexsort([tiles[name].to_numpy() for name in ("line_no", "variant", "doc")])
    )
    is_duplicate = np.zeros(len(lines), bool)
    for a, b in _iter_candidate_pairs(tiles, bounds, max_edits + 1):
        is_candidate = np.bitwise_count(parities[a] ^ parities[b]) <= 4 * max_edits
        a, b = a[is_candidate], b[is_candidate]
        earlier, later = np.where(ranks[a] < ranks[b], [a, b], [b, a])
        is_candidate = (
            (a != b)
            & (abs(lengths[a] - lengths[b]) <= max_edits)
            & ~is_duplicate[later]
        )
        later, earlier = np.divmod(
            np.unique((later * len(lines) + earlier)[is_candidate]), len(lines)
        )
        run_bounds = arrays.find_run_bounds(later)
        for i, candidates in zip(
            later[run_bounds[:-1]], np.split(earlier, run_bounds[1:-1])
        ):
            is_duplicate[i] = any(
                within_edit_distance(lines[i], lines[j], max_edits) for j in candidates
            )
    return tiles.select(["node"]).filter(is_duplicate)


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, bounds: np.ndarray, n_segments: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe row, indexed row) pairs that share a key across opposite sides of a tile."""
    key_counts = tiles["keys"].value_lengths().to_numpy()
    row_indices = np.arange(len(tiles)).repeat(key_counts)
    keys = arrays.factorize_strings(tiles["keys"].flatten())
    sides = 2 * np.arange(len(bounds) - 1).repeat(np.diff(bounds)) + tiles[
        "on_left"
    ].to_numpy(False)
    target_sides = sides ^ (tiles["left"].to_numpy() != tiles["right"].to_numpy())
    probes = target_sides[row_indices] << 32 | keys
    entries = sides[row_indices] << 32 | keys
    indexed_positions = np.flatnonzero(arrays.concat_ranges(0, key_counts) < n_segments)
    indexed_positions = indexed_positions[np.argsort(entries[indexed_positions])]
    index = entries[indexed_positions]
    postings = row_indices[indexed_positions]
    match_starts = np.searchsorted(index, probes)
    match_counts = np.searchsorted(index, probes, "right") - match_starts
    for chunk in arrays.slice_by_size(match_counts, _PAIR_BATCH_SIZE):
        yield row_indices[chunk].repeat(match_counts[chunk]), postings[
            arrays.concat_ranges(match_starts[chunk], match_counts[chunk])
        ]


def _lengths_and_parities(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return line lengths and 64-bit parity masks. Each character bigram flips one bit, so an edit flips at most four."""
    lengths = np.array([len(line) for line in lines])
    code_points = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    )
    bit_positions = (
        code_points[:-1] * np.uint32(0x85EBCA6B) + code_points[1:]
    ) * np.uint32(0x9E3779B1) >> 26
    return lengths, np.bitwise_xor.reduceat(
        np.uint64(1) << bit_positions, arrays.sizes_to_offsets(lengths + 1)[:-1]
    )
