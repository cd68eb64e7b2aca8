"""Table readers and parsing helpers for the reference models."""

import calendar
import csv
import json
import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from functools import cache
from types import SimpleNamespace
from zoneinfo import ZoneInfo, available_timezones

import pyarrow.parquet as pq

NUMERIC_TYPES = (int, float)
TIME_ZONES = available_timezones()


def model(function):
    function.is_model = True
    return function


class SourceTables:
    """Expose a source folder's tables as lists of deduplicated rows in arrival order."""

    def __init__(self, folder):
        self.folder = folder

    @cache
    def __getattr__(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        time_columns = [
            column
            for column in ("landed_at", "logged_at")
            if column in table.column_names
        ]
        key_columns = [
            table.column_names[0],
            *[c for c in ("line_no", "record_no") if c in table.column_names],
        ]
        rows_by_key = {
            tuple(row[column] for column in time_columns + key_columns): row
            for row in table.to_pylist()
        }
        return [SimpleNamespace(**rows_by_key[key]) for key in sorted(rows_by_key)]

    def files(self, feed):
        return [
            file for file in self.landed_files + self.partner_files if file.feed == feed
        ]

    def json(self, feed, expected_type=dict):
        parsed = [
            (file, read_json(file.body, expected_type)) for file in self.files(feed)
        ]
        return [(file, document) for file, document in parsed if document is not None]

    def xml(self, feed):
        parsed = [(file, read_xml(file.body)) for file in self.files(feed)]
        return [(file, root) for file, root in parsed if root is not None]

    def active(self, domain=None):
        links = [
            link
            for link in self.dealer_links
            if link.is_active or link.active_sales or link.active_chat
        ]
        return [link for link in links if domain in (None, link.domain)]

    @cache
    def links(self, domain, dealer_code):
        return [link for link in self.active(domain) if link.dealer_code == dealer_code]

    def link(self, domain, dealer_code):
        return first(self.links(domain, dealer_code))

    @cache
    def link_by_id(self, link_id):
        return first(link for link in self.dealer_links if link.link_id == link_id)


def first(items, default=None):
    return next(iter(items or ()), default)


def last(items):
    return first(reversed(list(items or ())))


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def latest_known(values):
    return last(value for value in values if value is not None)


def sorted_set(texts):
    return sorted({text for text in texts if text})


def trim(text):
    return text and text.strip(" \t\r\n")


def lower(text):
    return (text or "").lower()


def parse_number(text):
    return (
        float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", trim(text) or "") else None
    )


def parse_integer(text, bits=32):
    if re.fullmatch(r"-?[0-9]+", trim(text) or "") and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1):
        return int(text)
    return None


def sum_non_null(numbers):
    non_null_values = [value for value in numbers if value is not None]
    return sum(non_null_values) if non_null_values else None


def day(text, date_format="Y-m-d"):
    patterns = {
        "Y": "(?P<Y>[0-9]{4})",
        "y": "(?P<Y>[0-9]{2})",
        "m": "(?P<m>[0-9]{2})",
        "d": "(?P<d>[0-9]{2})",
    }
    match = re.fullmatch(
        "".join(patterns.get(char, char) for char in date_format), text or ""
    )
    try:
        return match and date(
            int(match["Y"]) + (2000 if "y" in date_format else 0),
            int(match["m"]),
            int(match["d"]),
        )
    except ValueError:
        return None


def add_months(start, months):
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    if not 1 <= year <= 9999:
        return None
    return date(
        year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
    )


def date_range(start, end, step=1):
    return [start + timedelta(days) for days in range(0, (end - start).days + 1, step)]


def parse_iso_datetime(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:?[0-5]\d)?", text or "", re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def parse_to_utc(text, time_zone="UTC"):
    timestamp = parse_iso_datetime(text)
    if timestamp is None or timestamp.tzinfo:
        return timestamp and timestamp.astimezone(UTC)
    if time_zone not in TIME_ZONES:
        return None
    candidates = [
        timestamp.replace(tzinfo=ZoneInfo(time_zone), fold=fold) for fold in (0, 1)
    ]
    return min(candidates, key=lambda candidate: candidate.utcoffset()).astimezone(UTC)


def format_local_time(timestamp, time_zone="UTC"):
    return (
        timestamp.astimezone(ZoneInfo(time_zone)).isoformat()[:19]
        if timestamp and time_zone in TIME_ZONES
        else None
    )


def from_millis(millis):
    return None if millis is None else datetime.fromtimestamp(millis // 1000, UTC)


def path_date(path):
    try:
        return date(*[int(part) for part in path.split("/")[3:6]])
    except (TypeError, ValueError):
        return None


def read_json(text, expected_type=dict):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return document if isinstance(document, expected_type) else None


def get(node, path, expected_type=str):
    """Return the value at a dotted path, or None if it is missing or has the wrong type."""
    for name in path.split(".") if path else ():
        node = node.get(name) if isinstance(node, dict) else None
    if expected_type is int and type(node) is float and node.is_integer():
        return int(node)
    return (
        node
        if type(node)
        in (expected_type if isinstance(expected_type, tuple) else (expected_type,))
        else None
    )


def get_list(node, path=""):
    return get(node, path, list) or []


def get_link_setting(link, path, expected_type=str):
    return get(read_json(link.metadata), path, expected_type) if link else None


def read_xml(text):
    try:
        root = ET.fromstring(text or "")
    except ET.ParseError:
        return None
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return root


def get_attribute(element, path, name):
    match = element.find(path)
    return None if match is None else match.get(name) or None


def text_lines(body):
    return re.split(r"\r?\n", body.lstrip("\r\n"))


def split_fields(line, separator):
    if len(separator) > 1:
        return line.split(separator)
    return first(csv.reader([line.replace("\r", "\0")], delimiter=separator)) or [""]


def parse_delimited(body, separator, normalize_header=lambda name: lower(trim(name))):
    """Parse delimited text into (line number, record) pairs, skipping empty lines and mismatched field counts."""
    if not body:
        return []
    header, *lines = text_lines(body)
    columns = [normalize_header(name) for name in split_fields(header, separator)]
    rows = [
        (line_no, split_fields(line, separator))
        for line_no, line in enumerate(lines, 1)
        if line
    ]
    valid_rows = [
        (line_no, [field.replace("\0", "\r") for field in fields])
        for line_no, fields in rows
        if len(fields) == len(columns)
    ]
    return [(line_no, dict(zip(columns, fields))) for line_no, fields in valid_rows]


def paginate(items, page_size):
    """Return (item, page number, total pages) for each item, numbering pages from 1."""
    return [
        (item, index // page_size + 1, -(-len(items) // page_size))
        for index, item in enumerate(items)
    ]


def runs_covering(event_time, interval, lookback):
    start = datetime.fromtimestamp(
        event_time.timestamp() // interval.total_seconds() * interval.total_seconds(),
        UTC,
    )
    return [
        run_time
        for run_time in (start + step * interval for step in range(4))
        if run_time - lookback <= event_time <= run_time
    ]


@cache
def tables(source):
    return SourceTables(source)
