"""Ingest CSV exports of a dealer's historical repair orders, sales and appointments, each with its own header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt.functions.base import alias_columns, recode
from forecourt.functions.delimited import COMMA
from forecourt.functions.numbers import zero_to_null, to_int, to_long
from forecourt.functions.text import empty, strip
from forecourt.functions.times import from_epoch_millis, utc_date, utc_time_of_day
from forecourt.operators.rules import validate_rows
from forecourt.plans.dms.catalog import (
    APPOINTMENT_ZONE,
    MAX_OP_CODE_LENGTH,
    MAX_OP_DESC_LENGTH,
    REPAIR_ORDER_ZONE,
    VEHICLE_SALE_ZONE,
    cut,
)
from forecourt.plans.dms.order_lines import aggregate_order_lines
from forecourt.sources.documents import (
    RECORD_METADATA_COLUMNS,
    parse_delimited_rows,
    to_line_records,
)
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.tables import read_delimited_feed

# Mappings from our column names to the lowercased source headers.
ORDER_HEADERS = {
    "ro_no": "ro number",
    "open_date": "open date",
    "total_amount": "total sale",
    "vin": "vin",
    "mileage": "ro mileage",
    "new_or_used": "new/used",
    "customer_no": "customer number",
    "last_name": "last name",
    "op_code": "operation codes",
    "op_desc": "operation code descriptions",
}
SALE_HEADERS = {
    "deal_id": "deal number",
    "deal_type": "deal type",
    "sale_date": "contract date",
    "delivery_date": "delivery date",
    "listed_price": "list price",
    "msrp": "msrp",
    "vehicle_cost": "cost",
    "sales_tax": "total tax",
    "profit": "gross profit",
    "payment_type": "sale type",
    "amount_financed": "amount financed",
    "apr": "apr",
    "finance_term": "term",
    "monthly_payment": "monthly payment",
    "first_payment": "first pay date",
    "residual_value": "residual amount",
    "miles_per_year": "mileage",
    "salesperson_id": "salesman 1 number",
    "salesperson_name": "salesman 1 name",
    "vin": "vin",
    "stock_no": "stock number",
    "make": "make",
    "model": "model",
    "model_year": "year",
    "mileage": "delivery mileage",
    "new_or_used": "new/used",
    "customer_no": "customer number",
    "first_name": "first name",
    "last_name": "last name",
    "email": "email 1",
    "cell_phone": "cell phone",
    "home_phone": "home phone",
    "address": "address line 1",
    "city": "city",
    "state": "state",
    "postal_code": "zip",
    "mail_optin": "block mail",
    "phone_optin": "block phone",
    "cobuyer_no": "co-buyer customer number",
    "cobuyer_first_name": "co-buyer first name",
    "cobuyer_last_name": "co-buyer last name",
    "cobuyer_email": "co-buyer email 1",
    "trade_in_vin": "trade 1 vin",
    "trade_in_make": "trade 1 make",
    "trade_in_model": "trade 1 model",
    "trade_in_year": "trade 1 year",
    "trade_payoff": "trade 1 payoff",
}
APPOINTMENT_HEADERS = {
    "appointment_no": "appointmentid",
    "slot_time": "appttime",
    "created_at": "appointmentcreatedtime",
    "updated_at": "appointmentmodifiedtime",
    "booked_through": "source",
    "last_ro_no": "rono",
    "customer_no": "custinfo_displayid",
    "first_name": "custinfo_firstname",
    "last_name": "custinfo_lastname",
    "email": "custinfo_email",
    "cell_phone": "custinfo_mobilenumber",
    "home_phone": "custinfo_homephone",
    "mail_optin": "optmail",
    "sms_optin": "opttxt",
    "vin": "vehinfo_vin",
    "make": "vehinfo_make",
    "model": "vehinfo_model",
    "model_year": "vehinfo_year",
}
CONDITIONS = {"NEW": "N", "USED": "U"}


def format_order_history(files: DataFrame) -> DataFrame:
    """Parse CSV exports and aggregate their lines into repair orders."""
    lines = validate_rows(
        parse_delimited_rows(files, COMMA, ORDER_HEADERS),
        no_order_number=empty("ro_no"),
    ).withColumns(
        {
            "op_code": cut(strip("op_code"), MAX_OP_CODE_LENGTH),
            "op_desc": cut(strip("op_desc"), MAX_OP_DESC_LENGTH),
        }
    )
    columns = REPAIR_ORDER_ZONE.typed(
        ["open_date", "total_amount", "vin", "customer_no", "last_name"]
    ) | {
        "mileage": when(col("mileage").rlike(r"\A[0-9]+\z"), to_int("mileage")).cast(
            "bigint"
        ),
        "new_or_used": recode("new_or_used", CONDITIONS),
    }
    orders = aggregate_order_lines(
        lines.drop("fields").withColumnRenamed("line", "raw"), col("raw")
    )
    return orders.select(
        *RECORD_METADATA_COLUMNS, "raw", "ro_no", "op_codes", *alias_columns(columns)
    )


def format_sale_history(files: DataFrame) -> DataFrame:
    """Parse CSV exports into vehicle sale records."""
    columns = VEHICLE_SALE_ZONE.typed(list(SALE_HEADERS))
    columns["new_or_used"] = recode("new_or_used", CONDITIONS)
    # The export flags blocked channels, so invert the flags to get opt-ins.
    columns |= {flag: ~columns[flag] for flag in ("mail_optin", "phone_optin")}
    return to_line_records(parse_delimited_rows(files, COMMA, SALE_HEADERS), columns)


def format_appointment_history(files: DataFrame) -> DataFrame:
    """Parse CSV exports into appointment records."""

    def parse_timestamp(name: str) -> Column:
        return from_epoch_millis(zero_to_null(to_long(name)))

    columns = APPOINTMENT_ZONE.typed(list(APPOINTMENT_HEADERS)) | {
        "slot_date": utc_date(parse_timestamp("slot_time")),
        "slot_time": utc_time_of_day(parse_timestamp("slot_time")),
        "created_at": parse_timestamp("created_at"),
        "updated_at": parse_timestamp("updated_at"),
    }
    return to_line_records(
        parse_delimited_rows(files, COMMA, APPOINTMENT_HEADERS), columns
    )


def repair_order_history_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest historical repair order exports into the unified zone, parsing each CSV file by its own header.

    Reads the `ro_history` feed, which has one line per operation; order-level values come from the first
    line. Malformed lines and lines without an order number are quarantined. Returns the new orders.
    """
    files = read_delimited_feed(spark, source, "ro_history", landed, folder)
    orders = REPAIR_ORDER_ZONE.ingest("ro_history", files, format_order_history, target)
    return orders.withColumn("mileage", col("mileage").cast("int")).select(
        "file_id",
        "ro_no",
        "open_date",
        "total_amount",
        "vin",
        "customer_no",
        "mileage",
        "new_or_used",
        "op_codes",
    )


def vehicle_sale_history_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest historical vehicle sale exports into the unified zone.

    Reads the `sale_history` feed, which has one CSV line per sale with any subset of `SALE_HEADERS`,
    and returns the new sales.
    """
    files = read_delimited_feed(spark, source, "sale_history", landed, folder)
    return VEHICLE_SALE_ZONE.ingest("sale_history", files, format_sale_history, target)


def appointment_history_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest historical appointment exports into the unified zone.

    Reads the `appointment_history` feed, whose timestamps are epoch milliseconds, and returns the new
    appointments.
    """
    files = read_delimited_feed(spark, source, "appointment_history", landed, folder)
    return APPOINTMENT_ZONE.ingest(
        "appointment_history", files, format_appointment_history, target
    )
