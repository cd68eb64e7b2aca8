"""Small synthetic test corpora, with text generated from random syllables."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from tests.support import create_df, normalize_value

# Column names that the operators use internally, plus some that need special quoting.
CLASHING_COLUMNS = """
    doc variant digest node key keys id spans removal kept lines blank part rank count before weight block left page
    of_source taken bin _input0 _input1 a.b c`d""".split()


def generate_prose(rng: random.Random, num_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tus",
        "é",
        "ßo",
        "ñi",
        "語",
        "va",
        "zed",
        "qui",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = generate_prose(rng, 1)
    return " ".join(words)


def make_edge_case_documents(
    seed: int = 1, family: int = 40
) -> list[tuple[int | None, str | None]]:
    """Return shuffled (doc_id, text) rows with exact duplicates, near duplicates, shared passages and edge cases."""
    rng = random.Random(seed)
    plain_texts = [
        "\n".join(
            generate_prose(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 6))
        )
        for _ in range(30)
    ]
    original = generate_prose(rng, 120)
    passage = generate_prose(rng, 60)
    long_text = generate_prose(rng, 30_000)
    texts = [
        *plain_texts,
        *[plain_texts[0]] * 5,
        *[mutate_words(rng, original, rng.randint(0, 3)) for _ in range(family)],
        *[
            f"{generate_prose(rng, rng.randint(0, 40))} {passage} {generate_prose(rng, rng.randint(0, 40))}"
            for _ in range(family)
        ],
        original.replace(" ", " \t\r\n\x0b\x0c"),
        original.replace(" ", "\xa0"),
        f"{long_text} {long_text[5000:6000]}",
        *["a" * 3000, "ab " * 900, "語" * 80, "\0" * 201, "x" * 200],
        *[None, None, "", " \n\n ", "one", "one", "one two three"],
    ]
    rows = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
    duplicate = (20_000, generate_prose(rng, 70))
    rows += [
        duplicate,
        duplicate,
        (20_001, generate_prose(rng, 50)),
        (20_001, generate_prose(rng, 50)),
        (None, plain_texts[1]),
        (None, None),
    ]
    rng.shuffle(rows)
    return rows


def documents(spark, rows, schema: str = "doc_id long, text string"):
    return create_df(spark, rows, schema)


def with_clashing_columns(df):
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])


def count_result_rows(df, *columns: str) -> Counter:
    """Count each combination of values in `columns`, after asserting that any clashing columns are unchanged."""
    rows = df.toArrow().to_pylist()
    if "a.b" in df.columns:
        assert all(
            row[name] == name
            for row in rows
            for name in CLASHING_COLUMNS
            if name not in columns
        )
    return Counter(normalize_value([row[name] for name in columns]) for row in rows)


def count_rows(rows) -> Counter:
    return Counter(normalize_value(row) for row in rows)
