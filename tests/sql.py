"""Run reference SQL queries in DuckDB.

Each query is stored next to its job and defines the expected result for the arguments in `examples`.
"""

from pathlib import Path

import duckdb
import pyarrow as pa

import forecourt
from forecourt.sources.schemas import SCHEMAS

SQL_FILES = {path.stem: path for path in Path(forecourt.__file__).parent.rglob("*.sql")}


def run_sql(job: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return connection.sql(
            SQL_FILES[job].read_text(encoding="utf-8")
        ).to_arrow_table()
