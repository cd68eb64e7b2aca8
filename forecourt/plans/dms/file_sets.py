"""Ingest file sets: three semicolon-separated files delivered in one folder.

The main file holds repair orders, sales or appointments; the other two hold the related customers and vehicles.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    regexp_replace,
    size,
    split,
    when,
    zip_with,
)

from forecourt.functions import lists
from forecourt.functions.base import alias_columns, make_struct
from forecourt.functions.delimited import SEMICOLON
from forecourt.functions.numbers import to_number
from forecourt.functions.paths import path_date, path_folder, path_name
from forecourt.functions.text import is_non_empty, empty_to_null
from forecourt.functions.times import to_date, utc_date
from forecourt.operators.dedupe import first_per_key, last_per_key
from forecourt.operators.joins import semi_join, lookup_join
from forecourt.operators.rules import (
    filter_accepted,
    all_matching_rules,
    filter_rejected,
    validate_rows,
)
from forecourt.plans.dms.catalog import (
    APPOINTMENT_ZONE,
    REPAIR_ORDER_ZONE,
    VEHICLE_SALE_ZONE,
)
from forecourt.plans.zones import Zone
from forecourt.sources.documents import LINEAGE_COLUMNS, parse_delimited_rows
from forecourt.sources.landing import ALL_TIME, FILE_ORDER, LandingRange
from forecourt.sources.tables import read_feed
from forecourt.storage.layouts import FolderOutput
from forecourt.storage.run import Run
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

_DATE_FORMAT = "dd/MM/yy"
# Mappings from our column names to the lowercased source headers.
CUSTOMER_HEADERS = {
    "customer_no": "dealer customer no",
    "first_name": "first name",
    "last_name": "last name",
    "email": "email",
    "cell_phone": "cell phone",
}
VEHICLE_HEADERS = {
    "vin": "vin no",
    "oem_name": "oem name",
    "model": "model",
    "make": "make",
    "model_year": "year",
}
ORDER_HEADERS = {
    "ro_no": "repair order no",
    "open_date": "open date",
    "total_amount": "total amount",
    "op_code": "operation code",
    "op_desc": "operation desc",
}
SALE_HEADERS = {
    "sale_date": "sale date",
    "deal_type": "deal type",
    "listed_price": "listed price",
    "msrp": "oem msrp",
    "adjustment": "discount on price",
    "vehicle_cost": "cost of vehicle",
    "sales_tax": "sales tax",
    "profit": "profit on sale",
    "mileage": "mileage on vehicle",
    "days_in_stock": "days in stock",
    "trade_in_value": "trade in value",
    "residual_value": "value at end of lease",
    "miles_per_year": "miles per year",
    "has_service_contract": "service contract yes no",
}
APPOINTMENT_HEADERS = {
    "appointment_no": "appointment no",
    "slot_date": "appointment date",
    "slot_time": "appointment time",
    "booked_through": "appointment source",
    "reason_code": "reason code",
    "created_at": "appointment create ts",
    "updated_at": "appointment update ts",
    "rescheduled": "rescheduled flag",
    "last_ro_no": "last ro no",
    "last_ro_date": "last ro date",
}


@dataclass(frozen=True)
class FileSet:
    """Defines a file set feed. The main file is the one whose name contains any of `marks`.

    With `needs_keys`, main-file lines without a customer id or a VIN are rejected; otherwise a null
    join key matches a customer or vehicle line whose key is also null.
    """

    feed: str
    marks: Sequence[str]
    headers: Mapping[str, str]
    zone: Zone
    values: Callable[[], Mapping[str, Column]]
    needs_keys: bool = False

    def file_types(self) -> dict[str, Column]:
        name_patterns = {self.marks[0]: self.marks, "CONS": ["CONS"], "VEH": ["VEH"]}
        return {
            file_type: path_name().rlike("|".join(name_patterns[file_type]))
            for file_type in sorted(name_patterns)
        }

    def completeness(self, files: DataFrame) -> DataFrame:
        type_conditions = self.file_types()
        missing_rules = {
            file_type: ~bool_or(matches & is_non_empty("body"))
            for file_type, matches in type_conditions.items()
        }
        return (
            files.groupBy(path_folder().alias("folder"))
            .agg(
                F.min(path_date()).alias("folder_date"),
                count("*").alias("files"),
                count_if(~greatest(*type_conditions.values())).alias("stray_files"),
                all_matching_rules(**missing_rules).alias("missing_types"),
            )
            .withColumn("complete", size("missing_types") == 0)
        )

    def lines(self, files: DataFrame) -> DataFrame:
        """Parse the latest file of each `kind` in every complete folder, converting empty fields to null."""
        file_type = explode(all_matching_rules(**self.file_types()))
        # Select files by name and timestamp to avoid shuffling file bodies through the two windows.
        classified_files = files.where(is_non_empty("body")).select(
            *FILE_ORDER, path_folder().alias("folder"), file_type.alias("kind")
        )
        latest_files = last_per_key(classified_files, ["folder", "kind"], FILE_ORDER)
        selected_files = latest_files.withColumn(
            "_kinds", count("*").over(Window.partitionBy("folder"))
        ).where("_kinds = 3")
        complete_sets = files.drop("folder").join(
            selected_files.select("file_id", "folder", "kind"), "file_id"
        )

        headers = {**self.headers, **CUSTOMER_HEADERS, **VEHICLE_HEADERS}
        rows = parse_delimited_rows(
            complete_sets, SEMICOLON, {**headers, "consumer_id": "consumer id"}
        )
        is_main = col("kind") == self.marks[0]
        if self.needs_keys:
            rows = validate_rows(
                rows,
                no_key=is_main & ~(is_non_empty("consumer_id") & is_non_empty("vin")),
            )
        customer_id = empty_to_null(
            when(is_main, col("consumer_id")).otherwise(col("customer_no"))
        )
        columns = {name: empty_to_null(name) for name in headers} | {
            # Some exports write their ids as floating-point numbers.
            "customer_no": regexp_replace(customer_id, r"\A([0-9]+)\.[0-9]+\z", "$1"),
            "filled_fields": size(lists.filter_non_empty("fields")),
            "raw": when(col("reason").isNotNull(), col("line")),
        }
        return rows.select(
            *LINEAGE_COLUMNS,
            "folder",
            "kind",
            "line_no",
            "reason",
            *alias_columns(columns),
        )

    def match(self, lines: DataFrame) -> DataFrame:
        """Join main-file lines to their folder's deduplicated customers and vehicles, flagging unmatched lines."""

        def filter_by_type(file_type: str) -> DataFrame:
            return filter_accepted(lines).where(col("kind") == file_type)

        def deduplicate(file_type: str, key: str, *order_by: Column) -> DataFrame:
            return first_per_key(
                filter_by_type(file_type),
                ["folder", key],
                [*order_by, desc("filled_fields"), "line_no"],
            )

        customers = deduplicate("CONS", "customer_no").selectExpr(
            "folder", *CUSTOMER_HEADERS, "false AS missing_customer"
        )
        vehicles = deduplicate("VEH", "vin", desc("oem_name"), desc("model"))
        vehicles = vehicles.selectExpr(
            "folder", *VEHICLE_HEADERS, "false AS missing_vehicle"
        )
        main_lines = filter_by_type(self.marks[0]).select(
            *LINEAGE_COLUMNS, "folder", "line_no", "customer_no", "vin", *self.headers
        )
        main_lines = lookup_join(
            main_lines, customers, ["folder", "customer_no"], null_safe=True
        )
        main_lines = lookup_join(
            main_lines, vehicles, ["folder", "vin"], null_safe=True
        )
        return main_lines.fillna(True, ["missing_customer", "missing_vehicle"])

    def publish_orphans(self, run: Run, joined: DataFrame) -> DataFrame:
        output_columns = [
            *LINEAGE_COLUMNS,
            "line_no",
            "customer_no",
            "vin",
            *self.headers,
            "missing_customer",
            "missing_vehicle",
        ]
        orphans = joined.where("missing_customer OR missing_vehicle").select(
            *output_columns
        )
        error_output = FolderOutput(
            f"{run.job}_errors", by=("dealer_code", "landing_date")
        )
        run.publish(
            error_output, orphans.withColumn("landing_date", utc_date("landed_at"))
        )
        return orphans

    def format(self, run: Run, files: DataFrame, landed: LandingRange) -> DataFrame:
        """Return matched records and rejected lines from new file sets, and report orphans and incomplete folders."""
        files = _get_files_in_changed_folders(run, files, landed)
        run.report("incomplete_folders", self.completeness(files).where("NOT complete"))
        lines = run.stage(self.lines(files))
        joined = run.stage(self.match(lines))
        self.publish_orphans(run, joined)

        matched = joined.where("NOT (missing_customer OR missing_vehicle)")
        deduplicated = first_per_key(
            matched, ["folder", "customer_no", "vin", *self.headers], ["line_no"]
        )
        columns = self.zone.typed([*CUSTOMER_HEADERS, *VEHICLE_HEADERS]) | dict(
            self.values()
        )
        lineage = [*LINEAGE_COLUMNS, col("line_no").alias("position")]
        rejected_lines = filter_rejected(lines).select(*lineage, "raw", "reason")
        return deduplicated.select(*lineage, *alias_columns(columns)).unionByName(
            rejected_lines, allowMissingColumns=True
        )

    def merge(
        self,
        files: DataFrame,
        target: str | None = None,
        landed: LandingRange = ALL_TIME,
    ) -> DataFrame:
        """Write valid records from new file sets to the unified zone and return them; the rest go to error outputs."""
        with Warehouse(files.sparkSession, target).run(f"{self.feed}_format") as run:
            validated = materialize(
                self.zone.combine({self.feed: self.format(run, files, landed)})
            )
            self.zone.publish(run, validated)
        return filter_accepted(validated).drop("raw")


def _order_values() -> dict[str, Column]:
    codes = split("op_code", r"\|")
    descriptions = split("op_desc", r"\|")
    operations = zip_with(
        codes,
        descriptions,
        lambda code, description: make_struct(op_code=code, op_desc=description),
    )
    return {
        "ro_no": col("ro_no"),
        "open_date": to_date("open_date", _DATE_FORMAT),
        "total_amount": to_number("total_amount"),
        "op_codes": F.filter(
            lists.null_to_empty_array(operations),
            lambda op: op["op_code"].isNotNull() & op["op_desc"].isNotNull(),
        ),
    }


ORDER_SETS = FileSet("ro_set", ["RO"], ORDER_HEADERS, REPAIR_ORDER_ZONE, _order_values)
SALE_SETS = FileSet(
    "sale_set",
    ["VS", "SalesTxn", "SaleTxn"],
    SALE_HEADERS,
    VEHICLE_SALE_ZONE,
    lambda: VEHICLE_SALE_ZONE.typed(list(SALE_HEADERS), _DATE_FORMAT),
    needs_keys=True,
)
APPOINTMENT_SETS = FileSet(
    "appointment_set",
    ["APPT"],
    APPOINTMENT_HEADERS,
    APPOINTMENT_ZONE,
    lambda: APPOINTMENT_ZONE.typed(list(APPOINTMENT_HEADERS), _DATE_FORMAT),
)


def file_set_completeness(
    spark: SparkSession, source: str, landed: LandingRange = ALL_TIME
) -> DataFrame:
    """Report which of the three files are missing or empty in each repair order file set.

    Each folder of the `ro_set` feed is one file set, and file types are inferred from file names.
    Returns one row per folder.
    """
    return ORDER_SETS.completeness(read_feed(spark, source, ORDER_SETS.feed, landed))


def file_set_orphans(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Report orders whose customer or vehicle is missing from their file set, for the dealer to correct.

    Checks the complete folders of the `ro_set` feed that received a new file. Writes the orphaned
    lines to `file_set_orphans_errors`, partitioned by dealer and landing date, and returns them.
    """
    with Warehouse(spark, target).run("file_set_orphans") as run:
        files = _get_files_in_changed_folders(
            run, read_feed(spark, source, ORDER_SETS.feed), landed
        )
        joined = materialize(ORDER_SETS.match(run.stage(ORDER_SETS.lines(files))))
        orphans = ORDER_SETS.publish_orphans(run, joined)
    return orphans.select(
        "file_id",
        "line_no",
        "ro_no",
        "customer_no",
        "vin",
        "missing_customer",
        "missing_vehicle",
    )


def repair_order_set_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Join the three files of each file set into repair orders for the unified zone.

    Duplicate customers and vehicles resolve to the most complete line. Incomplete folders are
    reported and retried when a new file lands in them; orphans go to `ro_set_format_errors`.
    Returns the new orders.
    """
    return ORDER_SETS.merge(
        read_feed(spark, source, ORDER_SETS.feed, folder=folder), target, landed
    ).select(
        path_folder().alias("folder"),
        "ro_no",
        "customer_no",
        "vin",
        "open_date",
        "total_amount",
        "last_name",
        "email",
        "make",
        "model",
        col("op_codes.op_code").alias("op_codes"),
    )


def vehicle_sale_set_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Join the three files of each file set into vehicle sales for the unified zone.

    Works like `repair_order_set_merge` on the `sale_set` feed, but rejects lines without a customer id
    or a VIN.
    """
    return SALE_SETS.merge(
        read_feed(spark, source, SALE_SETS.feed, folder=folder), target, landed
    )


def appointment_set_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Join the three files of each file set into appointments for the unified zone.

    Works like `repair_order_set_merge` on the `appointment_set` feed.
    """
    return APPOINTMENT_SETS.merge(
        read_feed(spark, source, APPOINTMENT_SETS.feed, folder=folder), target, landed
    )


def _get_files_in_changed_folders(
    run: Run, files: DataFrame, landed: LandingRange
) -> DataFrame:
    """Return all files landed so far in folders that received a new file, since a file set may span two runs."""
    files = (
        LandingRange(end=landed.end).select(files).withColumn("folder", path_folder())
    )
    return semi_join(
        files,
        run.unseen(landed.select(files), "file_id", ledger=f"{run.job}_set_files"),
        ["folder"],
    )
