"""Generate a fuzzed copy of the sample tables. All corruption is synthetic.

The fuzzer introduces key skew, timestamp ties, missing values, type changes and truncated payloads.
Only the tables' invariants are preserved: some columns are never null, and rows with the same ID are identical.
"""

import json
import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from forecourt.sources.schemas import SCHEMAS
from tests.support import write_table

PROTECTED_COLUMNS = {
    "line_no",
    "record_no",
    "link_id",
    "dealer_id",
    "domain",
    "feed",
    "is_active",
    "partner",
    "kind",
}
NON_NULL_COLUMNS = {
    "dealer_code",
    "landed_at",
    "logged_at",
    "feed_at",
    "created_at",
    "product",
    "request_type",
    "path",
}
NON_NULL_COLUMNS |= {"log_group", "log_stream"}
KEY_COLUMNS = {
    "ro_no",
    "customer_no",
    "appointment_no",
    "appointment_ref",
    "crm_lead_id",
    "crm_consumer_id",
    "customer_id",
}
KEY_COLUMNS |= {
    "ext_consumer_id",
    "vin",
    "stock_no",
    "dms_consumer_id",
    "converted_ro_no",
    "contract_date",
}
TABLES_WITH_DUPLICATES = {
    "ro_lines",
    "deal_records",
    "appointment_messages",
    "lead_records",
    "lead_changes",
}
TABLES_WITH_DUPLICATES |= {"consumer_rows", "privacy_messages"}
EDGE_CASE_STRINGS = [
    "",
    "",
    " ",
    "0",
    "000",
    "-7",
    " 12 ",
    "1e3",
    "12.50",
    "2025-02-30",
    "NaN",
    'Ünï <&> "q"',
    "a|b,c\r\nd",
]
EDGE_CASE_JSON = [
    None,
    None,
    "",
    7,
    2.5,
    True,
    False,
    [],
    {},
    [None],
    ["x"],
    {"x": 1},
    "text",
]


class DataFuzzer:
    """Randomly corrupt sample data. With `whole_files`, all rows from a file keep a common landing time."""

    def __init__(self, seed: int, rate: float = 0.04, whole_files: bool = False):
        self.random = random.Random(seed)
        self.rate = rate
        self.whole_files = whole_files

    def copy(self, source: str, output_dir: Path) -> str:
        tables = {
            name: pq.read_table(f"{source}/{name}.parquet").to_pylist()
            for name in SCHEMAS
        }
        dealer_codes = [row["dealer_code"] for row in tables["lead_records"]]
        self.busy_dealer = max(set(dealer_codes), key=dealer_codes.count)
        self.busy_keys = {}
        for name, rows in tables.items():
            id_column = SCHEMAS[name].split()[0]
            rows_by_key = {
                (row[id_column], row.get("line_no"), row.get("record_no")): row
                for row in rows
            }
            fuzzed_rows = [
                self.row(name, id_column, row) for row in rows_by_key.values()
            ]
            if name in TABLES_WITH_DUPLICATES:
                fuzzed_rows += self.random.choices(
                    fuzzed_rows, k=len(fuzzed_rows) // 10
                )
            self.random.shuffle(fuzzed_rows)
            for part in range(2):
                write_table(
                    output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                    name,
                    fuzzed_rows[part::2],
                )
        return str(output_dir)

    def chance(self, multiplier: float = 1) -> bool:
        return self.random.random() < self.rate * multiplier

    def row(self, table: str, id_column: str, row: dict) -> dict:
        row = dict(row)
        if table != "dealer_links":
            self.crowd(table, row)
        for column, value in row.items():
            if column in ("body", "payload", "metadata") and value:
                row[column] = self.document(value)
            elif (
                column in ("landed_at", "logged_at", "sent_at", "requested_at")
                and value
            ):
                row[column] = self.time(
                    value,
                    random.Random(row[id_column]) if self.whole_files else self.random,
                )
            elif column == "path" and self.chance():
                row[column] = re.sub(
                    r"/2025/\d+/\d+/",
                    self.random.choice(["/2025/2/30/", "/x/y/z/"]),
                    value,
                )
            elif column == "product" and self.chance():
                row[column] = "Sales"
            elif column == "message" and value and self.chance(2):
                row[column] = value[
                    : self.random.randrange(len(value))
                ] + self.random.choice(["", value])
            elif column not in (id_column, *PROTECTED_COLUMNS, *NON_NULL_COLUMNS):
                row[column] = self.value(value)
        return row

    def crowd(self, table: str, row: dict) -> None:
        """Introduce skew by assigning a third of the rows to one dealer, and half of those to its hot keys."""
        is_hot_dealer = row.get("dealer_code", self.busy_dealer) == self.busy_dealer
        keys = {
            column: row[column]
            for column in row
            if column in KEY_COLUMNS or column in ("link_id", "account_id")
        }
        for column, value in keys.items():
            if (
                is_hot_dealer
                and value
                and len(self.busy_keys.setdefault(column, [])) < 2
            ):
                self.busy_keys[column].append(value)
        if self.random.random() < 1 / 3:
            row.update(
                {"dealer_code": self.busy_dealer} if "dealer_code" in row else {}
            )
            if self.random.random() < 1 / 2:
                row.update(
                    {
                        column: self.random.choice(
                            self.busy_keys.get(column) or [keys[column]]
                        )
                        for column in keys
                    }
                )

    def time(self, timestamp: datetime, rng: random.Random) -> datetime:
        if rng.random() >= 5 * self.rate:
            return timestamp
        return timestamp.replace(hour=0, minute=0, second=0) - timedelta(
            minutes=rng.choice([0, 5, 30])
        )

    def value(self, value):
        if self.chance():
            return (
                self.random.choice([None, *EDGE_CASE_STRINGS])
                if isinstance(value, str)
                else None
            )
        if isinstance(value, dict):
            return {name: self.value(member) for name, member in value.items()}
        if isinstance(value, list):
            return [self.value(item) for item in value + value[: self.chance(3)]]
        if isinstance(value, str) and self.chance(0.5):
            return value.swapcase()
        if type(value) is int and self.chance():
            return self.random.choice([0, -3, 2**31 - 1, -(2**31)])
        return value

    def document(self, text: str) -> str | None:
        if self.chance():
            return self.random.choice(
                [
                    None,
                    "",
                    "[]",
                    "{}",
                    "null",
                    text + "x",
                    text[: self.random.randrange(len(text))],
                ]
            )
        if text.startswith("<"):
            return self.xml(text)
        try:
            return json.dumps(self.json(json.loads(text)), ensure_ascii=self.chance(10))
        except ValueError:
            return self.lines(text)

    def json(self, node):
        if self.chance():
            return self.random.choice(EDGE_CASE_JSON)
        if isinstance(node, dict):
            return {
                name: self.json(member)
                for name, member in node.items()
                if not self.chance(0.3)
            }
        if isinstance(node, list):
            return [self.json(item) for item in node + node[: self.chance(3)]]
        return (
            self.xml(node) if isinstance(node, str) and node.startswith("<") else node
        )

    def xml(self, text: str) -> str:
        def make_replacer(*replacements):
            return lambda match: (
                match.expand(self.random.choice(replacements))
                if self.chance()
                else match[0]
            )

        text = re.sub(
            r' ([A-Z]\w*)="([^"]*)"',
            make_replacer("", r' \1=""', r' \1=" \2 "', r' \1="&lt;&#233;"'),
            text,
        )
        text = re.sub(
            r"<([\w:]+)>([^<]+)</\1>",
            make_replacer("", r"<\1/>", r"<\1> \2 </\1>", r"<\1> </\1>"),
            text,
        )
        return re.sub(
            r"(</[\w:]+>|/>)<",
            make_replacer(r"\1\n  <", r"\1<!-- note --><", r"\1<Extra>1</Extra><"),
            text,
        )

    def lines(self, text: str) -> str:
        header, *lines = text.splitlines(keepends=True)
        fuzzed_lines = [
            (
                self.random.choice(
                    ["\n", line + line, line[3:], '"' + line, ",;" + line]
                )
                if self.chance(2)
                else line
            )
            for line in lines
        ]
        return "".join([header, *fuzzed_lines])
