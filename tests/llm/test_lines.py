import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.edit_distance import within_edit_distance
from forecourt.llm.lines import remove_repeated_lines
from tests.llm.brute_force import edit_distance, without_repeated_lines
from tests.llm.corpora import (
    count_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    count_result_rows,
    with_clashing_columns,
)


def add_typos(rng: random.Random, line: str, num_edits: int) -> str:
    """Return the line with up to `num_edits` random character insertions, deletions or substitutions."""
    for _ in range(num_edits):
        pos = rng.choice([0, len(line), *[rng.randint(0, len(line))] * 4])
        line = (
            line[:pos]
            + rng.choice(["", "#", "\U0001f600"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=1000, deadline=None)
@given(st.text("abé", max_size=10), st.text("abé", max_size=10), st.integers(0, 5))
def test_banded_edit_distance_matches_full_matrix(a, b, limit):
    assert within_edit_distance(a, b, limit) == (edit_distance(a, b) <= limit)


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "block_rows"), [(2, 30, 1024), (3, 12, 16)]
)
def test_line_deduplication_matches_brute_force(
    spark, max_edits, min_chars, block_rows
):
    rng = random.Random(max_edits)
    originals = [generate_prose(rng, 30)[:length] for length in range(5, 85)]
    lines = [
        add_typos(rng, line, rng.randint(0, max_edits + 2))
        for line in originals
        for _ in range(4)
    ]
    lines += [
        f"All of these lines share their start, and end with {rng.randrange(10**6)}"
        for _ in range(150)
    ]
    lines += [
        long_line := generate_prose(rng, 5000),
        add_typos(rng, long_line, 2),
        *["", " \t"] * 5,
    ]
    rng.shuffle(lines)
    rows = [
        (30_000 + i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)
    ] + make_edge_case_documents(family=5)
    df = with_clashing_columns(documents(spark, rows))
    deduplicated = remove_repeated_lines(
        df, max_edits, min_chars, block_rows=block_rows
    )
    expected = without_repeated_lines(rows, max_edits, min_chars)
    assert count_result_rows(
        deduplicated, "doc_id", "n_lines", "n_removed", "kept_text"
    ) == count_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
