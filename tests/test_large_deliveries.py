"""Test that individual output values stay bounded in size, however large the input file is."""

from dataclasses import replace

import pytest
from forecourt.streaming.changes import SALE_CHANGES
from tests.support import assert_same_rows, parse_utc, create_df


def make_deal_rows(file_id: int, vins: str) -> list[dict]:
    file_metadata = {"file_id": file_id, "landed_at": parse_utc(f"2025-03-0{file_id}")}
    return [
        file_metadata | {"record_no": i, "vehicles": [{"vin": vin}]}
        for i, vin in enumerate(vins, 1)
    ]


def test_late_records_fill_last_part_before_starting_new_part(spark):
    event_rows = [
        (1, "D", link_id, vins) for link_id in (7, 8) for vins in (["A", "B"], ["C"])
    ]
    events_df = create_df(
        spark,
        event_rows,
        "file_id long, dealer_code string, link_id long, vins array<string>",
    )
    late_df = create_df(
        spark,
        [(1, "D", "X"), (1, "D", "Y"), (2, "D", "Z")],
        "file_id long, dealer_code string, vin string",
    )
    parts_df = replace(SALE_CHANGES, keys_per_part=2).in_parts(late_df, events_df)
    assert_same_rows(parts_df.select("vin", "part_no"), [("X", 1), ("Y", 2), ("Z", 0)])


def test_rejects_zero_keys_per_part():
    with pytest.raises(ValueError, match="at least one key"):
        replace(SALE_CHANGES, keys_per_part=0)
