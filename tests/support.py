"""Test helpers for comparing results and building small source datasets."""

import csv
import io
import json
import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.session import build_session
from forecourt.sources.schemas import SCHEMAS, landing_table

# Job-generated columns excluded from exact comparison; each job's own tests check their properties.
NONDETERMINISTIC_COLUMNS = {
    "repair_order_load": "repair_order_id",
    "repair_order_zone_load": "repair_order_id",
    "repair_order_import_copy": "link_id consumer_id vehicle_id",
    "sale_import_buyer_copy": "consumer_id",
    "repair_order_op_code_load": "op_code_id",
    "dealer_onboarding": "link_id",
    "lead_adf_export": "document",
    "lead_brand_adf_export": "document",
    "appointment_adf_export": "document",
}


def create_local_session():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def normalize_value(value):
    """Normalize a value for comparison: convert collections to tuples and datetimes to UTC, and round floats."""
    if isinstance(value, dict):
        value = value.values()
    elif isinstance(value, float):
        return round(value, 4)
    elif isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    elif not isinstance(value, (list, tuple)):
        return value
    return tuple(normalize_value(item) for item in value)


def create_df(spark, rows, schema_ddl: str):
    """Create a DataFrame from row tuples and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def collect_rows(df) -> list[tuple]:
    return [normalize_value(row) for row in df.toArrow().to_pylist()]


def drop_nondeterministic_columns(job: str, df):
    return df.drop(*NONDETERMINISTIC_COLUMNS.get(job, "").split())


def assert_same_rows(df, expected) -> None:
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(normalize_value(row) for row in expected)
    extra, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not extra and not missing
    ), f"{df.columns}\nunexpected: {extra}\nmissing: {missing}"


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to a source folder, filling missing fields via `with_defaults`, and return its path.

    All other tables are written empty. Each `landed_files` row is routed to the landing table for its feed.
    """
    rows_by_table = {
        name: with_defaults(name, tables.get(name, [])) for name in SCHEMAS
    }
    files = rows_by_table["landed_files"]
    for name in ("landed_files", "partner_files"):
        rows_by_table[name] = [
            file for file in files if landing_table(file["feed"]) == name
        ]
    for name, rows in rows_by_table.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def with_defaults(table_name: str, rows: list[dict]) -> list[dict]:
    """Fill missing fields with defaults, including dealer D, sequential IDs from 1 and hourly landing times."""
    id_column = SCHEMAS[table_name].split()[0]
    filled_rows = []
    for row_no, row in enumerate(rows, 1):
        ts = datetime.fromtimestamp(
            parse_utc("2025-03-01").timestamp() + 3600 * row_no, UTC
        )
        defaults = {
            id_column: row_no,
            "line_no": 1,
            "record_no": 1,
            "dealer_code": "D",
            "is_active": True,
        }
        defaults |= {
            "landed_at": ts,
            "logged_at": ts,
            "created_at": ts,
            "dealer_id": row_no,
            "partner": "alder",
        }
        defaults |= {
            "log_group": "/jobs",
            "log_stream": "1",
            "path": f"alder/{row.get('feed')}/D/2025/3/1/{row_no}",
        }
        json_fields = {
            c: json.dumps(row[c])
            for c in ("body", "payload", "metadata")
            if isinstance(row.get(c), (dict, list))
        }
        filled_rows.append(defaults | row | json_fields)
    return filled_rows


def feed(name: str, *bodies) -> list[dict]:
    return [{"feed": name, "body": body} for body in bodies]


def read_data_files(folders: list[str]) -> dict[str, str]:
    """Return the contents of each part file, keyed by its path relative to its output folder."""
    return {
        str(path.relative_to(folder)): path.read_bytes().decode()
        for folder in folders
        for path in sorted(Path(folder).rglob("part-*"))
    }


def read_json_lines(folders: list[str]) -> list[dict]:
    return [
        json.loads(line)
        for text in read_data_files(folders).values()
        for line in text.split("\n")
        if line
    ]


def read_csv_files(folders: list[str]) -> list[tuple[str, list[dict]]]:
    """Return a (subfolder, rows) pair for each CSV file."""
    files = read_data_files(folders).items()
    return [
        (os.path.dirname(path), list(csv.DictReader(io.StringIO(text, newline=""))))
        for path, text in files
    ]
