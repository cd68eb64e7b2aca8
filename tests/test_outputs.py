"""Test the side outputs that jobs store and send downstream. Malformed files and credentials are synthetic."""

import gzip
import json
import xml.etree.ElementTree as ET
from datetime import date

import pytest

from forecourt import jobs
from forecourt.plans.dms.json_feeds import format_json_orders
from tests.models import expected_rows
from tests.models.basics import tables
from tests.support import assert_same_rows, parse_utc, feed


@pytest.mark.parametrize(
    ("job", "name"),
    [
        ("repair_order_xml_format", "ro_xml"),
        ("repair_order_json_format", "ro_json"),
        ("repair_order_history_format", "ro_history"),
        ("inventory_json_format", "stock_json"),
    ],
)
def test_gzipped_folder_input_matches_model(spark, sample, tmp_path, job, name):
    for file in tables(sample).files(name):
        path = tmp_path / f"drop {file.file_id}" / f"{file.path}.gz"
        path.parent.mkdir(parents=True)
        path.write_bytes(gzip.compress((file.body or "").encode()))
    result = getattr(jobs, job)(spark, sample, folder=str(tmp_path))
    assert_same_rows(
        result.drop("file_id"), [row[1:] for row in expected_rows(job, sample)]
    )


def test_history_file_split_spans_arrow_batches_and_defaults_to_one_chunk(
    spark, settings, tmp_path
):
    (folder := tmp_path / "D").mkdir()
    (folder / "export.csv").write_text("h\n" + "line\n" * 1000)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        chunks = jobs.history_file_split(
            spark, "unused", folder=str(folder), max_bytes=10 + 8 * 300
        )
    assert_same_rows(
        chunks["first_line", "last_line"],
        [(1, 300), (301, 600), (601, 900), (901, 1000)],
    )
    assert jobs.history_file_split(spark, "unused", folder=str(folder)).count() == 1


def test_brand_adf_documents_match_output_columns(spark, damaged):
    xpaths = {
        "first_name": "name[@part='first']",
        "postal_code": "postalcode",
        "model_year": "year",
    }
    for lead in jobs.lead_brand_adf_export(spark, damaged).collect():
        for column in (
            "first_name",
            "postal_code",
            "email",
            "phone",
            "make",
            "model",
            "model_year",
            "vin",
        ):
            assert (
                ET.fromstring(lead.document).findtext(
                    f".//{xpaths.get(column, column)}", ""
                )
                == lead[column]
            )
