"""Parse landed files into documents, records and lines.

Every result keeps the file's lineage columns and has a `reason` column, which is null unless the file
or line is rejected.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    reverse,
    size,
    transform,
    when,
)

from forecourt.functions.base import ColumnOrName, to_column, alias_columns
from forecourt.functions.delimited import Dialect, lines
from forecourt.functions.json_text import parse_json_file
from forecourt.functions.text import empty, null_to_empty, strip
from forecourt.functions.xml_text import parse_xml
from forecourt.operators.joins import lookup_join
from forecourt.operators.mapping import with_computed
from forecourt.operators.rules import first_matching_rule
from forecourt.operators.sizing import repartition_if_small
from forecourt.storage.scratch import materialize

LINEAGE_COLUMNS = ("file_id", "landed_at", "dealer_code", "path")
RECORD_METADATA_COLUMNS = (*LINEAGE_COLUMNS, "position", "reason")


def documents(files_df: DataFrame, parsed_body: Column) -> DataFrame:
    """Return one row per file with `parsed_body` as `document`. A null document marks the body as unreadable."""
    reason = first_matching_rule(
        empty_file=empty("body"), unreadable_file=col("document").isNull()
    )
    return with_computed(
        repartition_if_small(files_df, "file_id"), document=parsed_body
    ).select(*LINEAGE_COLUMNS, "document", reason.alias("reason"))


def parse_json_documents(files_df: DataFrame, schema: str) -> DataFrame:
    return documents(files_df, parse_json_file("body", schema))


def parse_xml_documents(files_df: DataFrame, schema: str) -> DataFrame:
    return documents(files_df, parse_xml("body", schema))


def explode_records(
    documents_df: DataFrame, array_col: ColumnOrName, **document_cols: Column
) -> DataFrame:
    """Explode `array_col` into one row per `record` with its 1-based `position`, keeping one row per rejected file.

    `document_cols` are document-level values to copy to every record.
    """
    items_df = documents_df.select(
        *LINEAGE_COLUMNS,
        "reason",
        *alias_columns(document_cols),
        when(col("reason").isNull(), to_column(array_col)).alias("_items")
    )
    return (
        items_df.select(
            *LINEAGE_COLUMNS,
            "reason",
            *document_cols,
            posexplode_outer("_items").alias("position", "record")
        )
        .where("position IS NOT NULL OR reason IS NOT NULL")
        .withColumn("position", col("position") + 1)
    )


def normalize_header(header: Column) -> Column:
    return lower(strip(header))


def split_lines(
    files_df: DataFrame,
    dialect: Dialect,
    header_name: Callable[[Column], Column] = normalize_header,
    **header_exprs: Column
) -> DataFrame:
    """Return one row per non-empty line of each file, with `line_no`, `line`, `fields` and the file's `header`.

    `files_df` has either one row per file with its `body`, or one row per line. The header is line 0,
    and an empty body yields only that line. `header_exprs` are additional columns derived from `header`
    once per file.
    """

    def with_header(df: DataFrame, header_line: Column, is_empty: Column) -> DataFrame:
        header = transform(dialect.fields(header_line), lambda name: header_name(name))
        with_header_df = with_computed(df, header=header, _empty=is_empty)
        return (
            with_computed(with_header_df, **header_exprs)
            if header_exprs
            else with_header_df
        )

    if "body" in files_df.columns:
        split_df = with_computed(
            repartition_if_small(files_df, "file_id"),
            _lines=lines(null_to_empty("body")),
        )
        with_header_df = with_header(split_df, col("_lines")[0], empty("body"))
        passthrough_cols = [
            name for name in with_header_df.columns if name not in ("body", "_lines")
        ]
        lines_df = with_header_df.select(
            *passthrough_cols, posexplode("_lines").alias("line_no", "line")
        )
    else:
        headers_df = with_header(files_df.where("line_no = 0"), col("line"), lit(False))
        lines_df = lookup_join(
            files_df,
            materialize(
                headers_df.select("file_id", "header", "_empty", *header_exprs)
            ),
            ["file_id"],
        )
    lines_df = lines_df.where("line <> '' OR line_no = 0")
    reason = first_matching_rule(
        empty_file=col("_empty"), bad_line=size("fields") != size("header")
    )
    return (
        with_computed(lines_df, fields=dialect.fields("line"))
        .withColumn("reason", reason)
        .drop("_empty")
    )


def parse_delimited_rows(
    files_df: DataFrame,
    dialect: Dialect,
    column_map: Mapping[str, str],
    header_name: Callable[[Column], Column] = normalize_header,
) -> DataFrame:
    """Parse files with reordered or missing columns into one row per data line, plus one per empty file.

    `column_map` maps output column names to headers as normalized by `header_name`. A missing column
    is null, whereas an empty field is ''. If a header is duplicated, the last occurrence is used.
    """
    reversed_header = reverse("header")
    positions_from_end = array(
        *[
            array_position(reversed_header, header).cast("int")
            for header in column_map.values()
        ]
    )
    lines_df = split_lines(
        files_df, dialect, header_name, _from_end=positions_from_end
    ).where("line_no > 0 OR reason IS NOT NULL")
    value_cols = {
        name: get("fields", size("fields") - col("_from_end")[index])
        for index, name in enumerate(column_map)
    }
    return lines_df.withColumns(value_cols).drop("header", "_from_end")


def to_line_records(lines_df: DataFrame, value_cols: Mapping[str, Column]) -> DataFrame:
    """Convert delimited rows to records with the given columns. Rejected rows keep their original text in `raw`."""
    metadata_cols = {
        "position": "line_no",
        "raw": when(col("reason").isNotNull(), col("line")),
    }
    return lines_df.select(
        *LINEAGE_COLUMNS,
        "reason",
        *alias_columns(metadata_cols),
        *alias_columns(value_cols)
    )
