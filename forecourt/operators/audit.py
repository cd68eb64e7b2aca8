"""Column-level diffs between two versions of a row."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, when

from forecourt.functions.base import ColumnOrName, to_column, make_struct


def diff_columns(
    column_pairs: Mapping[str, tuple[ColumnOrName, ColumnOrName]],
) -> Column:
    """Return an array of (name, old, new) structs for the named (old, new) pairs that differ.

    The comparison is null-safe, and the returned values are cast to strings.
    """
    changes = [
        when(to_column(old).eqNullSafe(to_column(new)), array()).otherwise(
            array(
                make_struct(
                    name=lit(name),
                    old=to_column(old).cast("string"),
                    new=to_column(new).cast("string"),
                )
            )
        )
        for name, (old, new) in column_pairs.items()
    ]
    return concat(*changes)
