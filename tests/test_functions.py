"""Edge-case tests for column expressions. The malformed documents are synthetic."""

import csv
import json
import xml.etree.ElementTree as ET
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array, col, explode, lit, map_keys

from forecourt.functions import numbers, paths, text, times
from forecourt.functions.coercion import coerce
from forecourt.functions.delimited import COMMA, PIPE, PIPE_CARET, lines
from forecourt.functions.json_text import parse_json, set_json_field
from forecourt.functions.xml_text import render_element, parse_xml, render_value_element
from forecourt.session import allow_duplicate_json_keys
from tests.support import parse_utc, normalize_value, collect_rows


@pytest.fixture(
    params=[("true", "UTC"), ("false", "Australia/Adelaide")],
    ids=["ansi", "lenient-adelaide"],
)
def evaluate(spark, settings, request):
    """Yield a function that evaluates a column expression on each input string."""
    allow_duplicate_json_keys(spark)

    def evaluate_expression(expression, inputs):
        df = spark.range(1).select(
            explode(array(*[lit(s).cast("string") for s in inputs])).alias("x")
        )
        return [
            value
            for (value,) in collect_rows(df.select(expression(col("x")).alias("y")))
        ]

    with settings(
        dict(
            zip(["spark.sql.ansi.enabled", "spark.sql.session.timeZone"], request.param)
        )
    ):
        yield evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_results(expression, expected, invalid_inputs=()):
        expected = expected | dict.fromkeys([None, "", *invalid_inputs])
        assert dict(zip(expected, evaluate(expression, expected))) == {
            x: normalize_value(y) for x, y in expected.items()
        }

    return assert_results


def test_number_parsing_accepts_only_plain_decimals(check):
    invalid = ["1e3", "+1", ".5", "5.", "NaN", "Infinity", "1,000", "1 2", "٣", "1d"]
    check(numbers.to_number, {" 12.50\t": 12.5, "-3": -3.0, "007\n": 7.0}, invalid)
    check(
        numbers.to_int,
        {" -12 ": -12, "2147483647": 2147483647, "0" * 30 + "1": 1},
        [*invalid, "2147483648", "1.0"],
    )


def test_coerce_casts_strings_to_target_type(check):
    check(lambda x: coerce(x, "double"), {"1,234.5": 1234.5}, ["POA"])
    check(lambda x: coerce(x, "boolean"), {" Y": True, "FALSE": False}, ["maybe"])
    check(
        lambda x: coerce(x, "timestamp", "dd/MM/yy"),
        {"07/03/25": parse_utc("2025-03-07")},
    )


def test_to_date_requires_exact_format(check):
    check(
        times.to_date,
        {"2024-02-29": date(2024, 2, 29)},
        ["2025-02-29", "2025-3-7", "2025", "2025-03-07 ", "0000-01-01"],
    )
    check(
        lambda x: times.to_date(x, "dd/MM/yy"),
        {"31/12/99": date(2099, 12, 31)},
        ["12/31/99"],
    )
    check(
        lambda x: times.to_date(x, "yyyyMMdd"),
        {"20250307": date(2025, 3, 7)},
        ["0", "202503071", "20251301"],
    )


def test_parses_iso_timestamps(check):
    expected = {
        "2025-03-07T10:00:00": parse_utc("2025-03-07T10:00"),
        "2025-03-07T10:00:00Z": parse_utc("2025-03-07T10:00"),
        "2025-03-07T10:00:00-0530": parse_utc("2025-03-07T15:30"),
        "2025-03-07T10:00:00+23:00": parse_utc("2025-03-06T11:00"),
        "1969-12-31T23:59:59": parse_utc("1969-12-31T23:59:59"),
    }
    invalid = [
        "2025-03-07 10:00:00",
        "2025-03-07T24:00:00",
        "2025-03-07T10:00:60",
        "2025-03-07T10:00:00.5",
        "2025-03-07",
    ]
    check(times.parse_iso_instant, expected, invalid)


@pytest.mark.parametrize(
    ("zone", "local", "utc"),
    [
        ("America/New_York", "2025-03-09T02:30:00", "2025-03-09T07:30"),
        ("America/New_York", "2025-03-09T01:59:59", "2025-03-09T06:59:59"),
        ("America/New_York", "2025-11-02T01:30:00", "2025-11-02T06:30"),
        ("America/New_York", "2025-11-02T00:59:59", "2025-11-02T04:59:59"),
        ("Australia/Adelaide", "2025-04-06T02:30:00", "2025-04-05T17:00"),
    ],
)
def test_local_times_in_dst_transition_use_standard_offset(check, zone, local, utc):
    check(lambda x: times.parse_iso_instant(x, lit(zone)), {local: parse_utc(utc)})


def test_valid_zone_accepts_only_iana_names(check):
    check(
        times.valid_zone,
        {"UTC": "UTC", "Europe/London": "Europe/London"},
        ["Nowhere/Central", "+02:00", "PST", "utc"],
    )


def test_covering_run_times_with_overlapping_windows(check):
    def build_expr(include_run_time):
        return lambda x: times.get_covering_run_times(
            times.parse_iso_instant(x),
            timedelta(hours=1),
            timedelta(minutes=65),
            include_run_time,
        )

    ten, eleven, noon = (parse_utc(f"2025-03-07T{hour}:00") for hour in (10, 11, 12))
    shared_cases = {
        "2025-03-07T10:54:59": [eleven],
        "2025-03-07T10:55:00": [eleven, noon],
    }
    check(
        build_expr(include_run_time=True),
        {"2025-03-07T10:00:00": [ten, eleven], **shared_cases},
    )
    check(
        build_expr(include_run_time=False),
        {"2025-03-07T10:00:00": [eleven], **shared_cases},
    )


def test_extracts_date_from_path(check):
    valid = {
        "a/b/c/2025/3/7/f.csv": date(2025, 3, 7),
        "a/b/c/2025/03/07/x/f": date(2025, 3, 7),
    }
    check(
        paths.path_date,
        valid,
        ["a/b/c/2025/2/30/f", "a/b/2025/3/7/f", "a/b/c/2025/3/7x/f"],
    )


def test_extracts_phone_numbers(check):
    check(
        lambda x: text.extract_labelled_digits(x, "Cell:"),
        {"Home:1 Cell:22": "22", "Cell: Cell:3": "3"},
        ["cell:1", "Cell: 1"],
    )
    check(
        lambda x: text.extract_last_digits(x, 10),
        {"+1 (555) 010-0199": "5550100199"},
        ["555-0199"],
    )


def test_parse_json_returns_null_for_mismatched_field_types(check):
    expected = {
        '{"s": 1, "n": "1", "list": {"a": 1}, "flag": true}': (None, None, None, True),
        '{"list": ["a", 2, null, ["b"]], "n": 2.0, "flag": "true"}': (
            None,
            2,
            ("a", None, None, None),
            None,
        ),
        ' {"s": "first", "s": "last", "n": 2.5, "S": "other"}\n': (
            "last",
            None,
            None,
            None,
        ),
        '{"n": 2147483648}': (None, None, None, None),
    }
    invalid = [
        "[]",
        "null",
        '"x"',
        "{",
        '{"s": "a"} x',
        "{}{}",
        "{},1",
        "{}]",
        "{'s': 1}",
        '{"n": NaN}',
        '{"s": "a",}',
    ]
    check(
        lambda x: parse_json(
            x, "struct<s:string, n:int, list:array<string>, flag:boolean>"
        ),
        expected,
        invalid,
    )


def test_variant_map_preserves_fields_of_any_type(check):
    expected = {
        '{"a": 1, "b": "x", "c": null, "d": {}}': ["a", "b", "c", "d"],
        "{}": [],
    }
    check(
        lambda x: map_keys(parse_json(x, "map<string,variant>")), expected, ["[]", "{"]
    )


def test_json_patch_distinguishes_null_from_missing(check):
    expected = {
        "{}": [None],
        '{"a": null}': [[None]],
        '{"a": ""}': [[""]],
        '{"a": 5}': [None],
    }
    check(lambda x: parse_json(x, "struct<a:string>", patch=["a"]), expected)


def test_set_json_field_preserves_other_fields(evaluate):
    documents = [
        '{"a": {"b": 1, "c": [1, null]}, "d": null, "e": 1.5}',
        '{"a": 3}',
        None,
    ]
    updated = [
        json.loads(result)
        for result in evaluate(
            lambda x: set_json_field(x, ["a", "b"], "new"), documents
        )
    ]
    assert updated == [
        {"a": {"b": "new", "c": [1, None]}, "d": None, "e": 1.5},
        *[{"a": {"b": "new"}}] * 2,
    ]


def test_parse_xml_requires_single_well_formed_document(check):
    expected = {
        '<?xml version="1.0"?>\n<d:R xmlns:d="u"><d:A k=" 1"/><d:T> a&amp;b </d:T></d:R>\n': (
            [[" 1"]],
            " a&b ",
        ),
        "<!-- a --><R><X><T>no</T></X><T><![CDATA[<x>]]></T></R><!-- b -->": (
            None,
            "<x>",
        ),
        "<R/>": (None, None),
    }
    malformed = [
        "<R><T>a</T>",
        "<R/>x",
        "<R></R><R></R>",
        "<R><T>a & b</T></R>",
        "<R><X></R>",
        "text",
        "<R>&nbsp;</R>",
    ]
    check(
        lambda x: parse_xml(x, "A array<struct<_k:string>>, T string"),
        expected,
        malformed,
    )


def test_xml_text_round_trip(evaluate):
    values = {
        "a & <b> ]]> 'ć' 🚗": "a & <b> ]]> 'ć' 🚗",
        " a\r\nb\t": " a\r\nb\t",
        "a\x00\x0b￾b": "ab",
        "": None,
    }
    documents = evaluate(
        lambda x: render_element("r", render_value_element('v kind="k"', x)), values
    )
    assert [
        ET.fromstring(document).findtext("v[@kind='k']") for document in documents
    ] == list(values.values())


def test_field_splitting_matches_csv_module(evaluate):
    samples = [
        "a,b",
        ",",
        'a,"b,c",',
        '"a ""b""",""',
        '"open,to the end',
        'a"b,"c"d,e',
        '"' + "x" * 50_000 + '",y',
    ]
    assert evaluate(COMMA.fields, samples) == [
        tuple(next(csv.reader([line]))) for line in samples
    ]
    assert evaluate(PIPE.fields, ['a|"b|c"|']) == [("a", "b|c", "")]
    assert evaluate(PIPE_CARET.fields, ['a|^|"b|^||^|c|d']) == [("a", '"b', "", "c|d")]


def test_delimited_fields_round_trip(evaluate):
    values = ["plain", 'a "b", c', " padded ", ""]
    assert evaluate(lambda x: COMMA.fields(COMMA.line(x, lit(1))), values) == [
        (value, "1") for value in values
    ]


def test_lines_strips_bom_and_line_endings(evaluate):
    assert evaluate(lines, ["﻿\r\nh\r\n\na\rb\n"]) == [("h", "", "a\rb", "")]
