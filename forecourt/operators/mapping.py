"""Configuration-driven field mappings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

FieldMapping = Mapping[str, str | Column | None]


def apply_mapping(df: DataFrame, mapping: FieldMapping) -> DataFrame:
    """Map a partner's columns to the target field names.

    Each source is a case-insensitive column name or an expression. Partners may omit columns
    from their exports, so a missing column becomes a null of type string.
    """
    source_columns = {name.lower(): name for name in df.columns}

    def resolve_source(source: str | Column | None) -> Column:
        if isinstance(source, Column):
            return source
        name = source_columns.get((source or "").lower())
        return (
            lit(None).cast("string")
            if name is None
            else col("`{}`".format(name.replace("`", "``")))
        )

    return df.select(
        *[resolve_source(source).alias(target) for target, source in mapping.items()]
    )


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    Predicate pushdown inlines a plain projection into every filter pushed through it, which would
    parse a document once per condition. A generator acts as a barrier to that pushdown.
    """
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )
