"""Load historical sales from an import store, where each source system has its own payload layout."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, datediff, lit, when

from forecourt.functions.base import is_true, make_struct
from forecourt.functions.json_text import is_object, get_variant_field
from forecourt.functions.numbers import to_int, to_number, remove_commas
from forecourt.functions.text import is_non_empty, empty_to_null
from forecourt.functions.times import to_date
from forecourt.operators.mapping import with_computed
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.plans.dms.catalog import build_contract_struct
from forecourt.sources.documents import (
    RECORD_METADATA_COLUMNS,
    parse_json_documents,
    explode_records,
)
from forecourt.sources.tables import read_feed
from forecourt.storage.layouts import Table
from forecourt.storage.warehouse import Warehouse

# Dealer codes the import store uses when the dealer is unknown.
PLACEHOLDER_DEALER_CODES = ("undefined", "N/A")

_RECORD_KEY_SCHEMA = "file_id bigint, position int"
IMPORTED_SALES = Table(
    "imported_sales",
    f"""{_RECORD_KEY_SCHEMA}, dealer_code string, source string, vin string, sale_date date, listed_price double, mileage int,
    days_in_stock int""",
)
# The buyer, sale and vehicle tables join on the source record key (file_id, position).
IMPORTED_BUYERS = Table(
    "imported_buyers",
    f"""{_RECORD_KEY_SCHEMA}, consumer_id bigint, dealer_code string, source string, vin string, customer_no string,
    first_name string, last_name string, email string, cell_phone string, postal_code string,
    email_optin boolean, phone_optin boolean, postal_optin boolean, sms_optin boolean""",
)
BUYER_SALES = Table(
    "imported_buyer_sales",
    f"{_RECORD_KEY_SCHEMA}, sale_date date, listed_price double, days_in_stock int",
)
BUYER_VEHICLES = Table(
    "imported_buyer_vehicles", f"{_RECORD_KEY_SCHEMA}, vin string, mileage int"
)

_BUYER_COLUMNS = (
    "customer_no",
    "first_name",
    "last_name",
    "email",
    "cell_phone",
    "postal_code",
)
_CONSENT_COLUMNS = ("email_optin", "phone_optin", "mail_optin", "sms_optin")


class SourceLayout(NamedTuple):
    """A source system's payload layout. `texts` (sale and buyer) and `terms` (contract) map field names to JSON paths."""

    date_layout: str
    texts: Mapping[str, str]
    terms: Mapping[str, str]
    has_contract: Callable[[], Column]
    consents: Callable[[], list[Column]]


def _at(path: str, data_type: str = "string") -> Column:
    return get_variant_field("record", path, data_type)


def _explicit_consents(
    opt_in_value: str, email_path: str, phone_path: str, mail_path: str
) -> list[Column]:
    """Return consent flags that require an explicit opt-in. Phone consent also applies to SMS."""
    return [
        is_true(_at(path) == opt_in_value)
        for path in (email_path, phone_path, mail_path, phone_path)
    ]


def _implied_consents() -> list[Column]:
    """Return consent flags that are true unless opted out, or null if `doNotContact` is missing or blocks all contact."""
    block_all, block_email, block_sms = (
        is_true(_at(f"user.doNotContact.{flag}", "boolean"))
        for flag in ("ever", "email", "sms")
    )
    is_consent_known = is_object(_at("user.doNotContact", "variant")) & ~block_all
    return [
        when(is_consent_known, consent)
        for consent in (~block_email, True, True, ~block_sms)
    ]


_FIRST_CONTRACT_PATH = "deal.detail.ServiceContracts.0"
SOURCE_LAYOUTS = {
    "alder": SourceLayout(
        "yyyy-MM-dd",
        {
            "vin": "VIN.0",
            "sold": "DealEvent1Date.0",
            "price": "OutTheDoorPrice.0",
            "mileage": "VehicleMileage.0",
            "first_name": "user.firstName",
            "last_name": "user.lastName",
            "email": "Email1.0",
            "cell_phone": "user.sms",
            "postal_code": "ZipOrPostalCode.0",
        },
        {
            "contract_name": "Insurance1Name.0",
            "start_date": "ContractDate.0",
            "amount": "Ins1Income.0",
            "cost": "Ins1Cost.0",
            "deductible": "Insurance1Deductible.0",
            "expiration_months": "Term.0",
            "expiration_miles": "Insurance1LimitMiles.0",
        },
        lambda: is_non_empty(_at("Insurance1Name.0")),
        _implied_consents,
    ),
    "birch": SourceLayout(
        "yyyyMMdd",
        {
            "vin": "vehicle.VIN",
            "sold": "DealDate",
            "price": "deal.detail.RetailPrice",
            "mileage": "vehicle.Odometer",
            "stocked": "vehicle.DateInInventory",
            "customer_no": "BuyerCustomerNumber",
            "first_name": "BuyerFirstName",
            "last_name": "BuyerLastName",
            "email": "customerInformation.Email1",
            "cell_phone": "customerInformation.CellPhone",
            "postal_code": "customerInformation.ZipCode",
        },
        {
            "contract_name": f"{_FIRST_CONTRACT_PATH}.ServiceContract.ContractName",
            "start_date": f"{_FIRST_CONTRACT_PATH}.ServiceContract.ContractStartDate",
            "amount": "deal.detail.ServiceContractAmount",
            "cost": "deal.detail.ServiceContractCost",
            "deductible": f"{_FIRST_CONTRACT_PATH}.ServiceContract.ContractDeductible",
            "expiration_months": f"{_FIRST_CONTRACT_PATH}.ServiceContract.ContractExpirationMonths",
            "expiration_miles": f"{_FIRST_CONTRACT_PATH}.ServiceContract.ContractExpirationMiles",
        },
        lambda: _at(_FIRST_CONTRACT_PATH, "variant").isNotNull(),
        lambda: _explicit_consents(
            "Y",
            *[
                f"customerInformation.AllowContactBy{channel}"
                for channel in ("Email", "Phone", "Postal")
            ],
        ),
    ),
    "cedar": SourceLayout(
        "MM/dd/yyyy",
        {
            "vin": "VIN",
            "sold": "Contract Date",
            "price": "List Price",
            "mileage": "Mileage",
            "stocked": "Inventory Date",
            "customer_no": "Customer Number",
            "first_name": "First Name",
            "last_name": "Last Name",
            "email": "Email 1",
            "cell_phone": "Cell Phone",
            "postal_code": "Zip",
        },
        {
            "contract_name": "Warranty 1 Name",
            "start_date": "Contract Date",
            "amount": "Warranty 1 Sale",
            "cost": "Warranty 1 Cost",
            "expiration_months": "Warranty 1 Term",
            "expiration_miles": "Warranty 1 Miles",
        },
        lambda: is_non_empty(_at("Insurance Profit")),
        lambda: _explicit_consents("N", "Block Email", "Block Phone", "Block Mail"),
    ),
}


def filter_sales_files(files: DataFrame) -> DataFrame:
    """Keep sales files with a non-placeholder dealer code, plus any unparseable files, and add a `source` column."""
    documents = parse_json_documents(
        files, "struct<source:string, dataType:string, data:variant>"
    )
    is_dealer_sales_file = (col("document.dataType") == "SALES") & ~col(
        "dealer_code"
    ).isin(*PLACEHOLDER_DEALER_CODES)
    return documents.where(is_dealer_sales_file | col("reason").isNotNull()).withColumn(
        "source", col("document.source")
    )


def parse_imported_sales(files: DataFrame, with_buyers: bool = True) -> DataFrame:
    """Parse import files into one row per sale, using the layout of each file's `source` system."""
    source = col("source")
    data = col("document.data")
    documents = validate_rows(
        filter_sales_files(files), unknown_source=~is_true(source.isin(*SOURCE_LAYOUTS))
    )
    single_record_array = when(is_object(data), array(data))
    sales = explode_records(
        documents,
        coalesce(data.try_cast("array<variant>"), single_record_array),
        source=source,
    )
    sale_structs = [
        when(
            source == name,
            make_struct(
                **_sale_columns(layout),
                **(_buyer_and_contract_columns(layout) if with_buyers else {}),
            ),
        )
        for name, layout in SOURCE_LAYOUTS.items()
    ]
    return with_computed(sales, sale=coalesce(*sale_structs)).select(
        *RECORD_METADATA_COLUMNS, "source", "sale.*"
    )


def format_imported_sales(files: DataFrame, with_buyers: bool = True) -> DataFrame:
    """Parse imported sales and conform them to the unified zone schema."""
    return (
        parse_imported_sales(files, with_buyers)
        .drop("source")
        .withColumn("mileage", col("mileage").cast("bigint"))
    )


def sale_import_copy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    through_file_id: int | None = None,
) -> DataFrame:
    """Copy sales from files above the file id high-water mark, up to `through_file_id`, and return the full table.

    Reads the `sale_import` feed. Unparseable files and unknown source systems are quarantined without
    blocking the load. `imported_sales` and the high-water mark are committed atomically, so an
    interrupted run neither loses nor duplicates rows.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("sale_import_copy") as run:
        files = run.beyond_mark(
            read_feed(spark, source, "sale_import"), "file_id", through_file_id
        )
        sales = run.stage(parse_imported_sales(files, with_buyers=False))
        run.append(IMPORTED_SALES, filter_accepted(sales))
        run.quarantine(sales.select(*RECORD_METADATA_COLUMNS, "source"))
    return warehouse.read(IMPORTED_SALES)


def sale_import_buyer_copy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    through_file_id: int | None = None,
) -> DataFrame:
    """Copy buyers from imported sales, normalizing each source system's contact preferences to four consent flags.

    Works like `sale_import_copy` on the `sale_import_full` feed. Buyers are never merged because customer numbers
    are unreliable. Appends to `imported_buyers` and its sale and vehicle tables, and returns the buyers.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("sale_import_buyer_copy") as run:
        files = run.beyond_mark(
            read_feed(spark, source, "sale_import_full"), "file_id", through_file_id
        )
        sales = run.stage(
            parse_imported_sales(files).withColumnRenamed("mail_optin", "postal_optin")
        )
        run.append(IMPORTED_BUYERS, filter_accepted(sales), id_column="consumer_id")
        run.append(BUYER_SALES, filter_accepted(sales))
        run.append(BUYER_VEHICLES, filter_accepted(sales))
        run.quarantine(sales.select(*RECORD_METADATA_COLUMNS, "source"))
    return warehouse.read(IMPORTED_BUYERS)


def _text_field(layout: SourceLayout, name: str) -> Column:
    return _at(layout.texts[name]) if name in layout.texts else lit(None).cast("string")


def _sale_columns(layout: SourceLayout) -> dict[str, Column]:
    sale_date, inventory_date = (
        to_date(_text_field(layout, name), layout.date_layout)
        for name in ("sold", "stocked")
    )
    return {
        "vin": empty_to_null(_text_field(layout, "vin")),
        "sale_date": sale_date,
        "listed_price": to_number(_text_field(layout, "price")),
        "mileage": to_int(remove_commas(_text_field(layout, "mileage"))),
        "days_in_stock": datediff(sale_date, inventory_date),
    }


def _buyer_and_contract_columns(layout: SourceLayout) -> dict[str, Column]:
    contract = build_contract_struct(
        layout.date_layout, **{name: _at(path) for name, path in layout.terms.items()}
    )
    return {
        **{name: empty_to_null(_text_field(layout, name)) for name in _BUYER_COLUMNS},
        **dict(zip(_CONSENT_COLUMNS, layout.consents())),
        "has_service_contract": layout.has_contract(),
        "contracts": when(layout.has_contract(), array(contract)),
    }
