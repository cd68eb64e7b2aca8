"""Best-fit packing of pieces into training sequences, planned from a histogram of their lengths.

Pieces of the same length are interchangeable, as are sequences that hold the same lengths. Best-fit
decreasing can therefore run on counts (Krell et al., "Efficient sequence packing without
cross-contamination", 2021), so planning time depends on the capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
)

from forecourt.llm.frames import NormalizedInput, stage
from forecourt.session import shuffle_partitions


class SlotRange(NamedTuple):
    """Slot assignments for pieces of a given `length` whose rank within that length is in [first_rank, end_rank).

    The pieces fill consecutive sequences from `first_sequence`, `per_sequence` in each, starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Yield best-fit decreasing assignments: longest pieces first, each in the fullest sequence that has room.

    Each length adds at most two groups of identically filled sequences, and a group holds at most
    sqrt(2 * capacity) distinct lengths, so there are fewer than 3 * capacity^1.5 slot ranges.
    """
    # Sorted tuples of (free space, first sequence, sequence count). Start with enough empty sequences for all pieces.
    sequence_groups = [(capacity, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            free_space, first_sequence, num_sequences = sequence_groups.pop(
                bisect_left(sequence_groups, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            yield SlotRange(
                length,
                rank,
                rank + num_used * per_sequence,
                first_sequence,
                per_sequence,
                capacity - free_space,
            )
            rank += num_used * per_sequence
            insort(
                sequence_groups,
                (free_space - per_sequence * length, first_sequence, num_used),
            )
            if num_used < num_sequences:
                insort(
                    sequence_groups,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )


def pack_best_fit(
    pieces: DataFrame,
    capacity: int = 2048,
    order_by: Sequence[str] = ("doc_id", "piece"),
    length_column: str = "length",
) -> DataFrame:
    """Add `sequence_id` and `offset` so that sequences are contiguous from 0 and hold at most `capacity` tokens.

    Only the length histogram is collected to the driver. Each piece is assigned a planned slot by its rank among
    pieces of the same length. Ranks derive from the `order_by` columns, so runs with the same settings are
    deterministic. They are computed within hash partitions to avoid skew on common lengths.

    Duplicate rows and rows that tie on `order_by` each get their own slot. A piece whose length is null or below 1
    takes no space and gets nulls; one longer than `capacity` raises ValueError. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    normalized = NormalizedInput(pieces)
    num_partitions = shuffle_partitions(spark)
    order_columns = [normalized[name] for name in order_by]
    partition_id = pmod(F.hash(*order_columns), lit(num_partitions))
    pieces_df = stage(
        normalized.rows.withColumns(
            {
                "length": greatest(normalized[length_column], lit(0)),
                "part": partition_id,
            }
        )
    )
    counts_df = stage(
        pieces_df.groupBy(
            least("length", lit(capacity + 1)).alias("length"), "part"
        ).count()
    )

    histogram = dict(
        counts_df.where("length > 0").groupBy("length").agg(F.sum("count")).collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than the capacity of {capacity}"
        )
    slots = [slot_range._asdict() for slot_range in plan_slots(histogram, capacity)]
    plan_df = spark.createDataFrame(
        pa.Table.from_pylist(
            slots, pa.schema(dict.fromkeys(SlotRange._fields, pa.int64()))
        )
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    local_rank = (
        row_number().over(Window.partitionBy("length", "part").orderBy(*order_columns))
        - 1
    )
    ranked_df = pieces_df.join(
        counts_df.withColumn("before", rank_offset), ["length", "part"]
    )
    ranked_df = ranked_df.withColumn("rank", col("before") + local_rank)
    assigned_df = ranked_df.join(
        broadcast(plan_df.withColumnRenamed("length", "slot_length")),
        expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
        "left",
    )
    return normalized.with_results(
        assigned_df,
        sequence_id=expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        offset=expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its concatenated token `ids` and the start `offsets` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences_df.select(
        "sequence_id", token_ids.alias("ids"), col("pieces.offset").alias("offsets")
    )
