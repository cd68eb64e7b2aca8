"""Ingest repair orders and appointments from the partner that sends arrays of nested JSON."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, transform, when

from forecourt.functions import lists
from forecourt.functions.base import alias_columns, make_struct
from forecourt.functions.numbers import sum_columns, zero_to_null, to_int
from forecourt.functions.text import null_to_empty, empty_to_null, matches_keyword
from forecourt.functions.times import from_epoch_millis, utc_date, utc_time_of_day
from forecourt.plans.dms.catalog import (
    APPOINTMENT_ZONE,
    NEW_VEHICLE_MILES,
    MAX_OP_DESC_LENGTH,
    REPAIR_ORDER_ZONE,
    cut,
)
from forecourt.sources.documents import (
    RECORD_METADATA_COLUMNS,
    parse_json_documents,
    explode_records,
)
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.tables import read_feed

_PAYERS = ("customerPay", "warrantyPay", "internalPay", "insurancePay")
_PAYER_SCHEMA = "struct<amount:double, laborCostAmount:double, partCostAmount:double>"
_JOBS_SCHEMA = """array<struct<
    payType:string, concern:string, operations:array<struct<opcode:string, opcodeDescription:string>>>>"""
_CUSTOMER_SCHEMA = """struct<
    arcId:string, firstName:string, lastName:string, email:string,
    address:struct<line1:string, line2:string, city:string, state:string, zip:string>,
    phones:array<struct<phoneType:string, number:string>>>"""
_ORDER_SCHEMA = f"""struct<
    repairOrderNumber:string, checkinTime:double, closedTime:double,
    primaryAdvisor:array<struct<firstName:string, lastName:string>>,
    invoice:struct<invoiceAmount:double, {", ".join(f"{payer}:{_PAYER_SCHEMA}" for payer in _PAYERS)}>,
    vehicle:struct<vin:string, make:string, model:string, year:variant, mileageOut:struct<unit:string, value:bigint>>,
    jobs:{_JOBS_SCHEMA}, customer:{_CUSTOMER_SCHEMA}>"""
_APPOINTMENT_SCHEMA = f"""struct<
    appointmentNumber:string, appointmentDateTime:double, customerComments:string,
    vehicle:struct<
        vin:string, stockNumber:string, make:string, model:string, year:string, mileage:bigint,
        lastServiceDate:double>,
    jobs:{_JOBS_SCHEMA}, customer:{_CUSTOMER_SCHEMA}>"""


def format_json_orders(files: DataFrame) -> DataFrame:
    """Parse JSON arrays into one row per repair order."""
    invoice = col("record.invoice")
    jobs = col("record.jobs")
    odometer = col("record.vehicle.mileageOut")
    opened_at = from_epoch_millis(zero_to_null("record.checkinTime"))
    advisors = transform(
        "record.primaryAdvisor",
        lambda a: concat_ws(
            " ", empty_to_null(a["firstName"]), empty_to_null(a["lastName"])
        ),
    )
    column_exprs = {
        "ro_no": "record.repairOrderNumber",
        "open_date": utc_date(opened_at),
        "opened_at": opened_at,
        "closed_at": from_epoch_millis(zero_to_null("record.closedTime")),
        "advisor_name": lists.find_last(lists.filter_non_empty(advisors)),
        "total_amount": invoice["invoiceAmount"],
        "consumer_amount": invoice["customerPay"]["amount"],
        "warranty_amount": invoice["warrantyPay"]["amount"],
        "internal_amount": invoice["internalPay"]["amount"],
        "order_cost": sum_columns(
            *[
                invoice[p][cost]
                for p in _PAYERS
                for cost in ("laborCostAmount", "partCostAmount")
            ]
        ),
        "pay_types": array_join(lists.sorted_distinct(jobs["payType"]), ","),
        "concerns": array_join(lists.sorted_distinct(jobs["concern"]), ","),
        "vin": "record.vehicle.vin",
        "make": "record.vehicle.make",
        "model": "record.vehicle.model",
        "model_year": to_int(col("record.vehicle.year").try_cast("string")),
        "mileage": when(matches_keyword(odometer["unit"], "MI"), odometer["value"]),
        **_extract_customer_and_operations(lambda text: cut(text, MAX_OP_DESC_LENGTH)),
    }
    return explode_records(
        parse_json_documents(files, f"array<{_ORDER_SCHEMA}>"), "document"
    ).select(*RECORD_METADATA_COLUMNS, *alias_columns(column_exprs))


def format_json_appointments(files: DataFrame) -> DataFrame:
    """Parse JSON arrays into one row per appointment.

    A vehicle is classified as new if its mileage is below `NEW_VEHICLE_MILES` and its model year is
    no earlier than the year before the file landed.
    """
    vehicle = col("record.vehicle")
    scheduled_at = from_epoch_millis(zero_to_null("record.appointmentDateTime"))
    year = zero_to_null(to_int(vehicle["year"]))
    mileage = zero_to_null(vehicle["mileage"])
    is_new = (mileage < NEW_VEHICLE_MILES) & (year >= F.year(utc_date("landed_at")) - 1)
    column_exprs = {
        "appointment_no": empty_to_null("record.appointmentNumber"),
        "slot_date": utc_date(scheduled_at),
        "slot_time": utc_time_of_day(scheduled_at),
        "comments": "record.customerComments",
        "last_ro_date": utc_date(
            from_epoch_millis(zero_to_null(vehicle["lastServiceDate"]))
        ),
        "vin": vehicle["vin"],
        "stock_no": vehicle["stockNumber"],
        "make": vehicle["make"],
        "model": vehicle["model"],
        "model_year": year,
        "mileage": mileage,
        "new_or_used": when(
            year.isNotNull() & mileage.isNotNull(), when(is_new, "N").otherwise("U")
        ),
        **_extract_customer_and_operations(null_to_empty),
    }
    return explode_records(
        parse_json_documents(files, f"array<{_APPOINTMENT_SCHEMA}>"), "document"
    ).select(*RECORD_METADATA_COLUMNS, *alias_columns(column_exprs))


def repair_order_json_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest nested JSON repair orders into the unified zone, including costs and the operations of every job.

    Reads the `ro_json` feed. The order cost is the sum of labor and parts costs across all payers. Mileage
    is kept only if it is reported in miles. Returns the newly ingested orders.
    """
    files = read_feed(spark, source, "ro_json", landed, folder)
    return REPAIR_ORDER_ZONE.ingest(
        "ro_json", files, format_json_orders, target
    ).select(
        "file_id",
        "position",
        "ro_no",
        "vin",
        "opened_at",
        "closed_at",
        "advisor_name",
        "total_amount",
        "order_cost",
        "pay_types",
        "concerns",
        "op_codes",
        "mileage",
        "cell_phone",
    )


def appointment_json_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest nested JSON appointments into the unified zone.

    Reads the `appointment_json` feed, where appointment times are in epoch milliseconds, and returns
    the newly ingested appointments.
    """
    files = read_feed(spark, source, "appointment_json", landed, folder)
    return APPOINTMENT_ZONE.ingest(
        "appointment_json", files, format_json_appointments, target
    )


def _extract_customer_and_operations(
    format_description: Callable[[Column], Column],
) -> dict[str, Column]:
    customer = col("record.customer")
    address = col("record.customer.address")

    def get_phone(phone_type: str) -> Column:
        return lists.find_last(
            customer["phones"], lambda p: matches_keyword(p["phoneType"], phone_type)
        )["number"]

    return {
        "customer_no": customer["arcId"],
        "first_name": customer["firstName"],
        "last_name": customer["lastName"],
        "email": customer["email"],
        "cell_phone": get_phone("MOBILE"),
        "home_phone": get_phone("HOME"),
        "address": empty_to_null(
            concat_ws(
                " ", empty_to_null(address["line1"]), empty_to_null(address["line2"])
            )
        ),
        "city": address["city"],
        "state": address["state"],
        "postal_code": address["zip"],
        "op_codes": transform(
            lists.flat_map("record.jobs", lambda job: job["operations"]),
            lambda op: make_struct(
                op_code=op["opcode"],
                op_desc=format_description(op["opcodeDescription"]),
            ),
        ),
    }
