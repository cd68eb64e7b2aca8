"""Helpers for searching and cleaning arrays in partner records. Null arrays are treated as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    collect_set,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from forecourt.functions.base import ColumnOrName, to_column

Predicate = Callable[[Column], Column]


def null_to_empty_array(items: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def first(items: ColumnOrName, predicate: Predicate | None = None) -> Column:
    return get(F.filter(items, predicate) if predicate else items, 0)


def find_last(items: ColumnOrName, predicate: Predicate | None = None) -> Column:
    return try_element_at(F.filter(items, predicate) if predicate else items, lit(-1))


def find_or_first(items: ColumnOrName, predicate: Predicate) -> Column:
    """Return the first element matching the predicate, falling back to the array's first element."""
    return coalesce(first(items, predicate), first(items))


def find_by_field(items: ColumnOrName, field_name: str, value: str) -> Column:
    """Return the first struct in the array whose `field_name` field equals `value`."""
    return first(items, lambda item: item[field_name] == value)


def flat_map(items: ColumnOrName, transform_fn: Callable[[Column], Column]) -> Column:
    """Map each element to an array and flatten the results, preserving order."""
    return null_to_empty_array(
        flatten(transform(items, lambda item: null_to_empty_array(transform_fn(item))))
    )


def filter_non_empty(strings: ColumnOrName) -> Column:
    return null_to_empty_array(F.filter(strings, lambda text: text != ""))


def sorted_distinct(strings: ColumnOrName) -> Column:
    """Return the array's distinct non-empty strings in sorted order."""
    return sort_array(array_distinct(filter_non_empty(strings)))


def collect_in_order(
    value: ColumnOrName, *order_by: ColumnOrName, ascending: bool = True
) -> Column:
    """Aggregate a group's values, including nulls, into an array sorted by `order_by`."""
    return sort_array(
        collect_list(struct(*order_by, to_column(value).alias("_item"))), ascending
    )["_item"]


def collect_sorted_set(value: ColumnOrName) -> Column:
    """Aggregate a group's distinct non-null values into a sorted array."""
    return sort_array(collect_set(value))
