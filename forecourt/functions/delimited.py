"""Parsing and formatting of delimited text in a column, for files that each have their own header."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from forecourt.functions.base import ColumnOrName, to_column

CRLF = "\r\n"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


@dataclass(frozen=True)
class Dialect:
    """A partner's delimiter and quoting settings. Quoting requires a single-character separator."""

    separator: str
    quoted: bool = True

    def fields(self, line: ColumnOrName) -> Column:
        """Split a line into all of its fields; `from_csv` would silently pad or truncate the row."""
        line = to_column(line)
        separator = (
            rf"\Q{self.separator}\E"
            if len(self.separator) > 1
            else rf"\{self.separator}"
        )
        simple_split = split(line, separator)
        if not self.quoted:
            return simple_split
        field_pattern = rf"((?:{_QUOTED_FIELD_PATTERN}){{0,1}}+[^{separator}]*+)"
        raw_fields = regexp_extract_all(
            concat(lit(self.separator), line), lit(separator + field_pattern), 1
        )
        return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
            simple_split
        )

    def line(self, *values: ColumnOrName) -> Column:
        """Join values into a delimited line, writing nulls as empty fields and quoting only where needed."""

        def quote_if_needed(value: Column) -> Column:
            quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
            return when(
                value.rlike(rf'["\r\n]|\Q{self.separator}\E'), quoted
            ).otherwise(value)

        strings = [
            coalesce(to_column(value).cast("string"), lit("")) for value in values
        ]
        return concat_ws(
            self.separator, *(map(quote_if_needed, strings) if self.quoted else strings)
        )


COMMA = Dialect(",")
SEMICOLON = Dialect(";")
PIPE = Dialect("|")
PIPE_CARET = Dialect("|^|", quoted=False)


def lines(text: ColumnOrName) -> Column:
    """Split file content into lines, dropping the byte-order mark, leading empty lines and line endings."""
    return split(replace(ltrim(text, lit("\ufeff\r\n")), lit("\r\n"), lit("\n")), "\n")


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)
