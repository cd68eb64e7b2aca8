import math
import random
from collections import Counter
from itertools import cycle

import pytest

from forecourt.llm.mixing import mix_sources, plan_mix
from tests.llm.brute_force import redistribute_targets, split_words
from tests.llm.corpora import (
    count_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    count_result_rows,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"
SOURCES = [
    "",
    "B",
    "a",
    "hot",
    "src10",
    "src2",
    "wordless",
    "é",
    "～",
    "\U0001f600",
    None,
]


def corpus():
    rng = random.Random(4)
    nonempty_sources = [source for source in SOURCES if source != "wordless"]
    rows = [
        (
            i,
            generate_prose(rng, rng.randint(5, 30)),
            rng.choice(["hot"] * 5 + nonempty_sources),
        )
        for i in range(4000)
    ]
    return [
        *rows,
        *[(*row, "src2") for row in make_edge_case_documents(family=0)],
        (-1, " ", "wordless"),
        (-2, None, "wordless"),
    ]


@pytest.mark.parametrize(
    ("weights", "budget"),
    [((5, 2, 1), 1.5), ((1,), 3), ({"hot": 1, "a": 9, None: 2, "absent": 5}, 0.4)],
)
def test_targets_and_sampled_sizes_match_reference_allocation(spark, weights, budget):
    rows, sizes = corpus(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    source_weights = (
        weights if isinstance(weights, dict) else dict(zip(SOURCES, cycle(weights)))
    )
    targets = redistribute_targets(
        sizes, {source: source_weights.get(source, 0) for source in sizes}, budget, 2
    )

    planned = plan_mix(
        with_clashing_columns(documents(spark, rows, SCHEMA)), weights, budget
    )
    planned = list(
        count_result_rows(
            planned,
            "doc_id",
            "text",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
        ).elements()
    )
    assert count_rows(row[:3] for row in planned) == count_rows(rows)
    sampled_sizes, variance = Counter(), Counter()
    for _, text, source, size, source_size, target, copies in planned:
        assert (size, source_size, target) == (
            len(split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        rate = targets[source] / max(sizes[source], 1)
        assert math.floor(rate) <= copies <= math.ceil(rate) <= 2
        sampled_sizes[source] += size * copies
        variance[source] += size**2 * (rate % 1) * (1 - rate % 1)
    assert all(
        abs(sampled_sizes[source] - target) <= 4 * math.sqrt(variance[source])
        for source, target in targets.items()
    )


def test_many_sources_are_ranked_across_partitions(spark, tiny_tasks):
    sizes = {f"s{i:03d}": 1 + i * 7 % 23 for i in range(200)}
    df = documents(
        spark, [(1, "w " * size, source) for source, size in sizes.items()], SCHEMA
    )
    targets = dict(plan_mix(df, (5, 2, 1), 1.5).select("source", "target").collect())
    assert targets == pytest.approx(
        redistribute_targets(sizes, dict(zip(sizes, cycle((5, 2, 1)))), 1.5, 2)
    )


def test_mix_matches_plan_regardless_of_input_partitioning(spark):
    df = with_clashing_columns(documents(spark, corpus()[-300:], SCHEMA))
    planned = count_result_rows(
        plan_mix(df, (5, 2, 1), 1.5), "doc_id", "text", "copies"
    ).elements()
    mixed = mix_sources(df.repartition(3), (5, 2, 1), budget=1.5)
    assert count_result_rows(mixed, "doc_id", "text", "copy") == count_rows(
        (*row, i) for *row, n in planned for i in range(n)
    )
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [], SCHEMA), (1,)).collect() == []
