import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.packing import assemble_sequences, pack_best_fit, plan_slots
from forecourt.llm.tokens import tokenize_to_pieces
from tests.llm.brute_force import best_fit_loads
from tests.llm.corpora import (
    count_rows,
    documents,
    make_edge_case_documents,
    count_result_rows,
    with_clashing_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths from (sequence, offset, length) placements, asserting no gaps or overlaps."""
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence]
        end_offsets[sequence] += length
    return sorted(end_offsets.values())


@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_plan_matches_sequential_best_fit(lengths):
    placements, ranks = [], defaultdict(list)
    for slots in plan_slots(Counter(lengths), 20):
        for rank in range(slots.first_rank, slots.end_rank):
            sequence, slot_index = divmod(rank - slots.first_rank, slots.per_sequence)
            placements.append(
                (
                    slots.first_sequence + sequence,
                    slots.first_offset + slot_index * slots.length,
                    slots.length,
                )
            )
            ranks[slots.length].append(rank)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert sequence_lengths(placements) == best_fit_loads(lengths, 20)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(1)
    assert (
        len(
            list(
                plan_slots(
                    {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
                )
            )
        )
        < 20_000
    )


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_piece_token_ids_match_full_text_tokenization(spark, name, word_by_word):
    rows = [
        *make_edge_case_documents(family=2),
        (1, "ΟΔΟΣ Σ e ́a it 's IT'S x\x1c<|endoftext|>y <|startoftext|> İ 123"),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], "<u4"
        )
        chunks = [
            token_ids[start : start + 100] for start in range(0, len(token_ids), 100)
        ]
        expected += [
            (doc_id, i, 100 * i, len(chunk), chunk.tobytes())
            for i, chunk in enumerate(chunks)
        ]
    pieces_df = tokenize_to_pieces(
        with_clashing_columns(documents(spark, rows)),
        tokenizer_file(name),
        100,
        7,
        word_by_word,
    )
    assert count_result_rows(
        pieces_df, "doc_id", "piece", "start", "length", "ids"
    ) == count_rows(expected)


def test_assigns_unique_slots_with_ties_duplicates_and_skewed_lengths(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, *range(50)]), 0, rng.choice([9, 64, rng.randint(1, 64)]))
        for _ in range(900)
    ]
    df = with_clashing_columns(
        documents(spark, [*rows, (1, 1, None), (1, 2, 0)], PIECES_SCHEMA)
    )
    packed = list(
        count_result_rows(
            pack_best_fit(df, 64), "doc_id", "piece", "length", "sequence_id", "offset"
        ).elements()
    )
    assert count_rows(row[:3] for row in packed if row[3] is not None) == count_rows(
        rows
    )
    assert {row[2:] for row in packed if row[3] is None} == {
        (None, None, None),
        (0, None, None),
    }
    placements = [
        (sequence, offset, length) for *_, length, sequence, offset in packed if length
    ]
    assert sequence_lengths(placements) == best_fit_loads(
        [length for *_, length in rows], 64
    )


def test_assembled_sequences_split_back_into_original_pieces(spark):
    pieces_df = tokenize_to_pieces(
        documents(spark, make_edge_case_documents(family=0)[:20]),
        tokenizer_file(),
        256,
        word_by_word=True,
    )
    recovered = [
        (chunk.tobytes(),)
        for sequence in assemble_sequences(pack_best_fit(pieces_df, 256)).collect()
        for chunk in np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
    ]
    assert count_rows(recovered) == count_result_rows(pieces_df, "ids")


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_best_fit(documents(spark, [(1, 0, 65)], PIECES_SCHEMA), 64)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_best_fit(
            tokenize_to_pieces(documents(spark, []), tokenizer_file())
        ).collect()
        == []
    )
