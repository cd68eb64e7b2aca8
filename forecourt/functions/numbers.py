"""Numeric parsing helpers. Only plain decimal notation is accepted: no exponents, 'NaN' or '+'."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, lit, replace, when

from forecourt.functions.base import ColumnOrName, to_column

_NUMBER_PATTERN = r"\A[ \t\r\n]*-?[0-9]+(?:\.[0-9]+)?[ \t\r\n]*\z"
_INTEGER_PATTERN = r"\A[ \t\r\n]*-?[0-9]+[ \t\r\n]*\z"


def to_number(text: ColumnOrName) -> Column:
    text = to_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_long(text: ColumnOrName) -> Column:
    text = to_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_int(text: ColumnOrName) -> Column:
    text = to_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def remove_commas(text: ColumnOrName) -> Column:
    return replace(text, lit(","), lit(""))


def zero_to_null(number: ColumnOrName) -> Column:
    """Replace 0 with null, for partners that use 0 to mean 'unknown'."""
    number = to_column(number)
    return when(number != 0, number)


def null_to_zero(number: ColumnOrName) -> Column:
    return coalesce(number, lit(0))


def sum_columns(*columns: ColumnOrName) -> Column:
    """Sum columns row-wise, treating nulls as 0."""
    return reduce(add, [null_to_zero(column) for column in columns])


def sum_non_null(numbers: ColumnOrName) -> Column:
    """Sum an array's non-null elements, returning null if there are none."""
    return aggregate(
        numbers, lit(None).cast("double"), lambda acc, x: coalesce(acc + x, acc, x)
    )
