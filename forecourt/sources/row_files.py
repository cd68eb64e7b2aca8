"""Parse delimited files into the raw table schemas, for partners whose files aren't landed as rows yet.

A line with the wrong number of fields becomes a row of null values, which the loaders reject and retain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    raise_error,
    shiftleft,
    when,
)
from pyspark.sql.types import StructType

from forecourt.functions.delimited import COMMA, PIPE, Dialect
from forecourt.functions.paths import path_epoch, path_partner
from forecourt.functions.text import first_non_empty
from forecourt.sources.documents import parse_delimited_rows
from forecourt.sources.schemas import SCHEMAS

# Mappings of table column name to lowercase file header.
ORDER_LINE_HEADERS = {
    "site": "site id",
    "ro_no": "ro id",
    "open_date": "ro open date",
    "close_date": "ro close date",
    "advisor": "ro advisor name",
    "ro_total": "ro total",
    "comments": "ro comments",
    "customer_no": "customer id",
    "first_name": "customer first name",
    "last_name": "customer last name",
    "email": "customer email",
    "zip": "customer zip",
    "phones": "customer phone numbers",
    "vin": "vehicle vin",
    "make": "vehicle make",
    "model": "vehicle model",
    "model_year": "vehicle year",
    "mileage": "vehicle mileage",
    "op_code": "op code",
    "op_desc": "op description",
}
CONSUMER_HEADERS = {
    "account_id": "account_id",
    "customer_id": "customer_id",
    "first_name": "first_name",
    "last_name": "last_name",
    "phone": "phone_number",
    "email": "email_address",
    "email_optin": "email_optin_flag",
    "sms_optin": "sms_optin_flag",
    "address_1": "address_1",
    "city": "city",
    "zip": "zip",
    "record_date": "record_date",
    "crm_lead_id": "crm_lead_id",
    "crm_vendor": "crm_vendor_name",
    "dms_consumer_id": "dms_consumer_id",
    "dms_vendor": "dms_vendor_name",
}
STOCK_HEADERS = {
    "vin": "vin",
    "stock_no": "stockno",
    "stock_condition": "condition",
    "model_year": "manuyear",
    "make": "make",
    "model": "model",
    "odometer": "odometer",
    "advertised_price": "advertisedprice",
    "drive_away_price": "driveawayprice",
    "colour": "bodycolour",
    "certified": "certified",
    "photo_urls": "photourl",
    "spec_codes": "speccodes",
    "comments": "comments",
}
# An inventory row ID is the file ID shifted left by this many bits, plus the line number.
_LINE_BITS = 24


def parse_order_lines(files: DataFrame) -> DataFrame:
    """Parse pipe-delimited repair order lines. A file can contain multiple stores, identified by site ID."""
    return _parse_table_rows(
        files,
        "ro_lines",
        PIPE,
        ORDER_LINE_HEADERS,
        dealer_code=first_non_empty("site", "dealer_code"),
    )


def consumer_rows(files: DataFrame) -> DataFrame:
    """Parse consumer CSV files, taking the product name from the partner segment of the path."""
    vendor = first_non_empty("crm_vendor", "dms_vendor")
    return _parse_table_rows(
        files,
        "consumer_rows",
        COMMA,
        CONSUMER_HEADERS,
        product=path_partner(),
        vendor_name=vendor,
    )


def inventory_rows(files: DataFrame) -> DataFrame:
    """Parse inventory files named `..._<epoch seconds>.csv`, using the landing time if the name has no timestamp.

    A malformed line fails the job, because loading the rest of the file would retire that line's vehicle.
    The job also fails if unique row IDs can't be generated.
    """
    base_row_id = shiftleft("file_id", _LINE_BITS)
    id_stats_df = files.groupBy(base_row_id).agg(
        count_distinct("file_id").alias("files"), F.max("line_no").alias("last")
    )
    if not id_stats_df.where(f"files > 1 OR last >= {1 << _LINE_BITS}").isEmpty():
        raise ValueError(
            f"stock lists have over {1 << _LINE_BITS} lines or clashing ids; split or touch the files"
        )
    error_message = concat(
        lit("bad line "), "line_no", lit(" in the stock list "), "path"
    )
    row_id = when(col("reason").isNull(), base_row_id + col("line_no")).otherwise(
        raise_error(error_message)
    )
    feed_at = coalesce(path_epoch("csv"), "landed_at")
    return _parse_table_rows(
        files, "inventory_rows", COMMA, STOCK_HEADERS, row_id=row_id, feed_at=feed_at
    )


ROW_READERS = {
    "ro_lines": parse_order_lines,
    "consumer_rows": consumer_rows,
    "inventory_rows": inventory_rows,
}


def _parse_table_rows(
    files: DataFrame,
    table: str,
    dialect: Dialect,
    column_map: dict[str, str],
    **derived_cols: Column,
) -> DataFrame:
    lines_df = parse_delimited_rows(files, dialect, column_map).where("line_no > 0")
    values_df = lines_df.withColumns(
        {name: when(col("reason").isNull(), col(name)) for name in column_map}
    )
    return values_df.withColumns(derived_cols).select(
        *StructType.fromDDL(SCHEMAS[table]).names
    )
