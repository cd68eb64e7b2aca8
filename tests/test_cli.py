import json
from datetime import date

import pytest

from forecourt.cli import build_parser, main
from forecourt.operators.filters import UnknownFilter
from forecourt.plans.inventory.stock_formats import XmlField, XmlProvider
from forecourt.streaming.runner import IngestConfig
from tests.examples import EXAMPLE_ARGS
from tests.models import expected_rows
from tests.support import assert_same_rows, parse_utc


def test_search_after_incremental_loads_and_compaction(
    spark, sample, tmp_path, target, capsys
):
    load_args = ["vehicle_sale_load", "--source", sample, "--target", target]
    main([*load_args, "--landed", "..2025-03-01"])
    main([*load_args, "--landed", "2025-03-01.."])
    main(["compact", "--target", target, "--min-folders", "2"])
    assert "vehicle_sales" in capsys.readouterr().out.splitlines()
    filters = json.dumps(EXAMPLE_ARGS["vehicle_sale_search"]["filters"])
    search_args = [
        "vehicle_sale_search",
        "--source",
        sample,
        "--target",
        target,
        "--filters",
        filters,
    ]
    main([*search_args, "--result", str(tmp_path / "page")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "page")),
        expected_rows("vehicle_sale_search", sample),
    )


@pytest.mark.parametrize(
    ("job", "option", "text", "value"),
    [
        ("missing_data_report", "first-day", "2025-03-07", date(2025, 3, 7)),
        ("inventory_search", "on-lot", "false", False),
        ("inventory_search", "dealer-code", "007", "007"),
        ("lead_search", "caller", "null", None),
        ("repair_order_search", "filters", '{"make": "Irvata"}', {"make": "Irvata"}),
        (
            "inventory_xml_to_csv",
            "provider",
            '{"item_tag": "unit", "columns": {"photos": {"tag": "pics", "entry": "pic"}}}',
            XmlProvider("unit", {"photos": XmlField("pics", "pic")}),
        ),
        ("lead_stream_dedupe", "intake", "/in", IngestConfig("/in")),
        (
            "lead_stream_dedupe",
            "intake",
            '{"inbox": "/in", "every": "1 minute"}',
            IngestConfig("/in", "1 minute"),
        ),
    ],
)
def test_options_are_parsed_by_type(job, option, text, value):
    options = vars(
        build_parser().parse_args([job, "--source", "/raw", f"--{option}", text])
    )
    assert options[option.replace("-", "_")] == value


def test_unknown_dealer_filter_raises(spark, sample):
    with pytest.raises(UnknownFilter):
        main(
            [
                "dealer_config_pages",
                "--source",
                sample,
                "--filters",
                '{"colour": "red"}',
            ]
        )


def test_options_default_to_current_run_without_filters():
    parser = build_parser(now=parse_utc("2026-01-01T06:00"))

    def parse_defaults(job):
        return parser.parse_args([job, "--source", "/raw"])

    assert (
        parse_defaults("missing_data_report").first_day
        == parse_defaults("missing_data_report").last_day
        == date(2025, 12, 31)
    )
    assert parse_defaults("booking_reconcile").now == parse_utc("2026-01-01T06:00")
    assert parse_defaults("history_file_split").max_bytes == 30 << 20
    assert parse_defaults("repair_order_search").filters is None
    with pytest.raises(SystemExit):
        parse_defaults("repair_order_replay")


def test_search_raises_when_target_is_not_a_warehouse(spark, sample, target):
    with pytest.raises(FileNotFoundError, match="nothing has been loaded"):
        main(["repair_order_search", "--source", sample, "--target", target])
