"""Parsing of landing zone paths of the form `partner/feed/dealer/yyyy/m/d/name`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    substring_index,
    timestamp_seconds,
    translate,
)

from forecourt.functions.base import ColumnOrName
from forecourt.functions.text import empty_to_null


def path_partner(path: ColumnOrName = "path") -> Column:
    return substring_index(path, "/", 1)


def path_name(path: ColumnOrName = "path") -> Column:
    return substring_index(path, "/", -1)


def path_folder(path: ColumnOrName = "path") -> Column:
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def path_date(path: ColumnOrName = "path") -> Column:
    """Extract the sender-assigned partition date from the path, or null if it is missing or invalid."""
    date_str = regexp_extract(
        path, r"\A(?:[^/]*/){3}((?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2})(?:/|\z)", 1
    )
    return translate(empty_to_null(date_str), "/", "-").try_cast("date")


def path_epoch(extension: str, path: ColumnOrName = "path") -> Column:
    """Extract the timestamp from a file name ending in `_<epoch seconds>.<extension>`, or null for other names."""
    seconds = regexp_extract(path, rf"(?i)_([0-9]{{1,10}})\.{extension}\z", 1)
    return timestamp_seconds(empty_to_null(seconds).cast("bigint"))
