"""Apply request filters given as name-value pairs."""

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

Filters = Mapping[str, object]

_COMPARISONS = {"": operator.eq, "_start": operator.ge, "_end": operator.le}


class UnknownFilter(ValueError):
    pass


def apply_filters(
    df: DataFrame,
    filters: Filters | None,
    struct_columns: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return the rows that match every filter.

    A filter named after a column tests for equality; `<column>_start` and `<column>_end` define an
    inclusive range. `struct_columns` lists structs holding joined tables, whose fields can also be
    filtered. If a name is ambiguous, its last occurrence takes precedence. A filter on an unknown
    column is ignored, or raises `UnknownFilter` if `strict` is set.
    """
    columns: dict[str, tuple[str, DataType]] = {
        f.name: (f.name, f.dataType) for f in df.schema
    }
    for struct_column in struct_columns:
        columns |= {
            f.name: (f"{struct_column}.{f.name}", f.dataType)
            for f in df.schema[struct_column].dataType
        }

    for name, value in (filters or {}).items():
        suffix = next(
            (
                s
                for s in _COMPARISONS
                if name.endswith(s) and name.removesuffix(s) in columns
            ),
            None,
        )
        if suffix is not None:
            path, data_type = columns[name.removesuffix(suffix)]
            df = df.where(_COMPARISONS[suffix](col(path), lit(value).cast(data_type)))
        elif strict:
            raise UnknownFilter(f"no column is called {name!r}")
    return df
