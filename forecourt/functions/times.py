"""Helpers for dates, ISO timestamps, dealer time zones and run schedules."""

import re
import zoneinfo
from datetime import timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array_contains,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    pmod,
    sequence,
    split,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    transform,
    translate,
    try_make_timestamp,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from forecourt.functions.base import ColumnOrName, to_column, let

ISO_DATE = "yyyy-MM-dd"

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):?[0-5][0-9])?\z"
)
_LOCAL_TIMESTAMP_LENGTH = len("2025-01-31T23:59:59")

# Inclusive bounds of the years 1 to 9999, in Unix epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_date(text: ColumnOrName, layout: str = ISO_DATE) -> Column:
    """Parse a date that exactly matches a numeric format such as 'MM/dd/yyyy'."""
    text = to_column(text)
    pattern = re.sub("[yMd]", "[0-9]", layout.replace("yyyy", "(?!0000)yyyy"))
    parsed = text if layout == ISO_DATE else try_to_timestamp(text, lit(layout))
    return when(text.rlike(rf"\A{pattern}\z"), parsed.try_cast("date"))


def plus_days(date: ColumnOrName, days: ColumnOrName) -> Column:
    """Add days to a date, returning null if the result is outside the years 1 to 9999."""
    epoch_days = unix_date(date) + to_column(days).cast("bigint")
    return when(
        epoch_days.between(_FIRST_SECOND // 86400, _LAST_SECOND // 86400),
        date_from_unix_date(epoch_days.cast("int")),
    )


def plus_months(date: ColumnOrName, months: ColumnOrName) -> Column:
    """Add months to a date, clamping to month end. Return null if the result is outside the years 1 to 9999."""
    months = to_column(months)
    month_index = year(date) * 12 + month(date) - 1 + months.cast("bigint")
    return when(
        month_index.between(12, 9999 * 12 + 11),
        add_months(date, months.try_cast("int")),
    )


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, rounded down to whole seconds."""
    seconds = floor(to_column(millis) / 1000)
    return when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND), timestamp_seconds(seconds)
    )


def to_local_timestamp(
    timestamp: ColumnOrName, zone: ColumnOrName | None = None
) -> Column:
    """Convert a timestamp to wall-clock time (timestamp_ntz) in `zone`, defaulting to UTC."""
    utc_ts = timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch_ntz())
    return (
        utc_ts
        if zone is None
        else convert_timezone(lit("UTC"), to_column(zone), utc_ts)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def utc_midnight(date: ColumnOrName) -> Column:
    return timestamp_seconds(unix_date(date).cast("bigint") * 86400)


def utc_time_of_day(timestamp: ColumnOrName) -> Column:
    return substring_index(format_iso_timestamp(timestamp), "T", -1)


def format_iso_timestamp(
    timestamp: ColumnOrName, zone: ColumnOrName | None = None
) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss in `zone`, defaulting to UTC."""
    return translate(
        substring(
            to_local_timestamp(timestamp, zone).cast("string"),
            1,
            _LOCAL_TIMESTAMP_LENGTH,
        ),
        " ",
        "T",
    )


def parse_iso_local_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp as wall-clock time (timestamp_ntz), ignoring any UTC offset."""
    text = to_column(text)
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        substring(text, 1, _LOCAL_TIMESTAMP_LENGTH).try_cast("timestamp_ntz"),
    )


def parse_iso_instant(text: ColumnOrName, zone: ColumnOrName | None = None) -> Column:
    """Parse an ISO timestamp. Values without an offset are interpreted in `zone`, defaulting to UTC.

    `zone` must contain valid time zone names or null (see `valid_zone`). A local time with a null zone returns null.
    """
    text = to_column(text)
    local_ts = parse_iso_local_timestamp(text)
    suffix = substring(text, _LOCAL_TIMESTAMP_LENGTH + 1, 6)
    offset_minutes = substring(suffix, 2, 2).try_cast("int") * 60 + substring(
        suffix, -2, 2
    ).try_cast("int")
    offset_seconds = (
        when(suffix.startswith("+"), offset_minutes * 60)
        .when(suffix.startswith("-"), offset_minutes * -60)
        .otherwise(0)
    )
    epoch_seconds = _to_epoch_seconds(local_ts) - offset_seconds
    if zone is not None:
        utc_ts = let(local_ts, lambda ts: _local_to_utc(ts, to_column(zone)))
        epoch_seconds = when(suffix == "", _to_epoch_seconds(utc_ts)).otherwise(
            epoch_seconds
        )
    return timestamp_seconds(epoch_seconds)


def valid_zone(name: ColumnOrName) -> Column:
    """Return the name if it is an IANA time zone supported by Spark, otherwise null."""
    name = to_column(name)
    is_iana_zone = array_contains(split(lit(_zone_names()), " "), name)
    is_supported = try_make_timestamp(
        *[lit(part) for part in (2000, 1, 1, 0, 0, 0)], name
    ).isNotNull()
    return when(is_iana_zone, when(is_supported, name))


def get_covering_run_times(
    timestamp: ColumnOrName,
    interval: timedelta,
    lookback: timedelta,
    own_start: bool = True,
) -> Column:
    """Return the start times of the scheduled runs whose lookback window contains `timestamp`.

    Runs start at each multiple of `interval`, and `lookback` must be at least that long, so each
    timestamp maps to one or more runs. Exploding the array avoids a range join against a calendar table.
    If `own_start` is false, a run's window excludes events at exactly its start time.
    """
    if lookback < interval:
        raise ValueError(
            "a look-back shorter than the period would leave gaps between runs"
        )
    interval_micros = to_micros(interval)
    earliest_start = unix_micros(timestamp) + (0 if own_start else 1)
    first_run = earliest_start + pmod(-earliest_start, lit(interval_micros))
    run_starts = sequence(
        first_run, unix_micros(timestamp) + to_micros(lookback), lit(interval_micros)
    )
    return transform(run_starts, lambda start: timestamp_micros(start))


def _local_to_utc(local_ts: Column, zone: Column) -> Column:
    """Convert local time to UTC, using the zone's standard offset in DST gaps and overlaps.

    Spark already does this for gaps, but resolves ambiguous times to their first (DST) occurrence.
    Applying the offset in effect a few hours later gives the second occurrence, if there is one.
    """
    utc = lit("UTC")
    lookahead = expr("INTERVAL 3 HOURS")

    def resolve_candidate(candidate_utc: Column) -> Column:
        round_trips = convert_timezone(utc, zone, candidate_utc) == local_ts
        return when(round_trips, candidate_utc).otherwise(
            convert_timezone(zone, utc, local_ts)
        )

    return let(
        convert_timezone(zone, utc, local_ts + lookahead) - lookahead, resolve_candidate
    )


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _to_epoch_seconds(utc_ts: Column) -> Column:
    return (utc_ts - _epoch_ntz()).cast("bigint")


@cache
def _zone_names() -> str:
    return " ".join(sorted(zoneinfo.available_timezones()))
