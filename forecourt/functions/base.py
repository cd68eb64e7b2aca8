"""Shared helpers for the column expression modules."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    lit,
    struct,
    transform,
    try_element_at,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, no matter how many times `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def recode(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a value in a small mapping, returning null for unmapped values."""
    pairs = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*pairs), to_column(value))


def is_true(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false so it can be negated safely."""
    return coalesce(condition, lit(False))


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    return [to_column(value).alias(name) for name, value in columns.items()]


def make_struct(**fields: ColumnOrName) -> Column:
    return struct(*alias_columns(fields))
