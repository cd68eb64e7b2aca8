"""String helpers. Partners use null and '' interchangeably, so both are treated as empty."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)

from forecourt.functions.base import ColumnOrName, to_column, is_true

WHITE_SPACE = " \t\r\n"


def is_non_empty(text: ColumnOrName) -> Column:
    text = to_column(text)
    return text.isNotNull() & (text != "")


def empty(text: ColumnOrName) -> Column:
    return ~is_non_empty(text)


def empty_to_null(text: ColumnOrName) -> Column:
    text = to_column(text)
    return when(text != "", text)


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def first_non_empty(*columns: ColumnOrName) -> Column:
    return coalesce(*[empty_to_null(column) for column in columns])


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def matches_keyword(text: ColumnOrName, *keywords: str) -> Column:
    """Return whether the text equals any keyword, ignoring case. The result is never null."""
    return is_true(lower(text).isin([keyword.lower() for keyword in keywords]))


def split_words(text: ColumnOrName) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(r"(?U)\S+"), 0)


def strip_leading_zeros(text: ColumnOrName) -> Column:
    """Strip zero padding so numbers can be compared across systems, returning null if nothing remains."""
    return empty_to_null(ltrim(text, lit("0")))


def extract_labelled_digits(text: ColumnOrName, label: str) -> Column:
    """Extract the first run of digits directly following `label`, as in 'Cell:555 Home:556'."""
    return empty_to_null(regexp_extract(text, rf"\Q{label}\E([0-9]+)", 1))


def extract_last_digits(text: ColumnOrName, count: int) -> Column:
    """Extract the last `count` digits of a formatted phone number, or null if it has fewer."""
    digits = regexp_replace(text, "[^0-9]", "")
    return when(length(digits) >= count, substring(digits, -count, count))
