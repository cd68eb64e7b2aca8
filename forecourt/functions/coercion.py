"""Coercion of strings to their target column types."""

from pyspark.sql import Column
from pyspark.sql.functions import lower

from forecourt.functions.base import ColumnOrName, recode
from forecourt.functions.numbers import to_int, to_long, to_number, remove_commas
from forecourt.functions.text import empty_to_null, strip
from forecourt.functions.times import ISO_DATE, to_date, utc_midnight

BOOLEAN_STRINGS = {
    "y": True,
    "yes": True,
    "true": True,
    "n": False,
    "no": False,
    "false": False,
}


def coerce(text: ColumnOrName, data_type: str, date_format: str = ISO_DATE) -> Column:
    """Convert a string to `data_type`, returning null if it is empty or invalid.

    Numbers may use commas as thousands separators. Timestamps are parsed from dates, as midnight UTC.
    """
    parsers = {
        "string": lambda: empty_to_null(text),
        "double": lambda: to_number(remove_commas(text)),
        "int": lambda: to_int(remove_commas(text)),
        "bigint": lambda: to_long(remove_commas(text)),
        "boolean": lambda: recode(lower(strip(text)), BOOLEAN_STRINGS),
        "date": lambda: to_date(text, date_format),
        "timestamp": lambda: utc_midnight(to_date(text, date_format)),
    }
    return parsers[data_type]()
