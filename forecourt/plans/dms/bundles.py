"""Parse partner feeds delivered as JSON bundles of XML fragments.

A bundle contains an array of repair orders, deals or appointments, plus maps of their details, customers and
vehicles. Fragments are exploded and joined because per-record map lookups would take quadratic time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    substring,
    transform,
    when,
)

from forecourt.functions import lists
from forecourt.functions.base import is_true, alias_columns, recode, make_struct
from forecourt.functions.numbers import null_to_zero, sum_non_null, to_int, to_number
from forecourt.functions.text import null_to_empty, empty_to_null, strip
from forecourt.functions.times import plus_months, to_date, utc_midnight
from forecourt.functions.xml_text import parse_xml
from forecourt.operators.dedupe import last_per_key
from forecourt.operators.joins import lookup_join
from forecourt.operators.mapping import with_computed
from forecourt.operators.rules import validate_rows
from forecourt.operators.sizing import repartition_if_small
from forecourt.plans.dms.catalog import (
    APPOINTMENT_ZONE,
    REPAIR_ORDER_ZONE,
    VEHICLE_SALE_ZONE,
    build_contract_struct,
)
from forecourt.sources.documents import (
    RECORD_METADATA_COLUMNS,
    parse_json_documents,
    explode_records,
)
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.tables import read_feed
from forecourt.storage.scratch import materialize

# Payer for each line, keyed by the partner's payment method (labor) or transaction group (parts).
LABOR_PAYERS = {"C": "consumer", "W": "warranty", "I": "internal"}
PART_PAYERS = {"O": "consumer", "S": "consumer", "W": "warranty", "I": "internal"}
# Payments per month, keyed by the partner's frequency code; other codes default to monthly.
PAYMENTS_PER_MONTH = {"W": 4.0, "B": 2.0, "S": 2.0, "Q": 1 / 3, "L": 1 / 6, "A": 1 / 12}
# Direct mappings from unified column names to XML elements, for deal details and service contracts.
DEAL_ELEMENTS = {
    "deal_type": "SaleType",
    "payment_type": "RecordType",
    "listed_price": "RetailPrice",
    "msrp": "MSRP",
    "vehicle_cost": "VehicleCost",
    "adjustment": "AdjCapitalizedCost",
    "sales_tax": "Tax1",
    "profit": "CommissionableGross",
    "mileage": "OdometerAtSale",
    "trade_in_value": "TradeAllowance",
    "trade_payoff": "TradePayoff",
    "amount_financed": "AmountFinanced",
    "apr": "APR",
    "first_payment": "DateFirstPayment",
    "payoff_date": "DateLastPayment",
    "residual_value": "ResidualAmount",
    "miles_per_year": "MilesYearAllow",
    "cobuyer_no": "CoBuyerNumber",
}
CONTRACT_ELEMENTS = {
    "contract_no": "ContractNumber",
    "contract_name": "ContractName",
    "start_date": "ContractStartDate",
    "amount": "ContractAmount",
    "cost": "ContractCost",
    "deductible": "ContractDeductible",
    "expiration_months": "ContractExpirationMonths",
    "expiration_miles": "ContractExpirationMiles",
}
# Equivalent mappings for customers and vehicles. Phone consent also covers SMS.
CUSTOMER_ELEMENTS = {
    "first_name": "FirstName",
    "last_name": "LastName",
    "email": "Email1",
    "cell_phone": "CellPhone",
    "home_phone": "PhoneNumber",
    "address": "Address1",
    "city": "City",
    "state": "StateCode",
    "postal_code": "ZipCode",
}
CONSENT_ELEMENTS = {
    "email_optin": "AllowContactByEmail",
    "phone_optin": "AllowContactByPhone",
    "mail_optin": "AllowContactByPostal",
    "sms_optin": "AllowContactByPhone",
}
VEHICLE_ELEMENTS = {
    "stock_no": "StockNumber",
    "make": "Make",
    "model": "Model",
    "model_year": "ModelYear",
    "mileage": "Odometer",
    "new_or_used": "TypeNU",
}

_DATE_FORMAT = "yyyyMMdd"
_ORDER_SCHEMA = """
    RepairOrderNumber string, CustomerKey string, VIN string, OpenDate string, CloseDate string, TotalSale string,
    PaymentMethod string"""
_ORDER_DETAILS_SCHEMA = """Detail array<struct<
    LaborDetails:struct<Labor:array<struct<
        LineType:string, LaborOpCode:string, LinePaymentMethod:string, LaborCost:string, LaborAmount:string>>>,
    PartLines:struct<PartLine:array<struct<TransGroup:string, Quantity:string, Cost:string, NetPrice:string>>>>>"""
_CUSTOMER_SCHEMA = ", ".join(
    f"{element} string"
    for element in sorted({*CUSTOMER_ELEMENTS.values(), *CONSENT_ELEMENTS.values()})
)
_VEHICLE_SCHEMA = ", ".join(
    f"{element} string"
    for element in (*VEHICLE_ELEMENTS.values(), "DateInService", "WarrantyMonths")
)
_DEAL_SCHEMA = (
    "DealNumber string, DealDate string, BuyerCustomerNumber string, VIN string"
)
_CONTRACT_SCHEMA = ", ".join(
    f"{element}:string" for element in CONTRACT_ELEMENTS.values()
)
_DEAL_DETAILS_SCHEMA = f"""
    {", ".join(f"{element} string" for element in DEAL_ELEMENTS.values())},
    LeaseTerm string, RetailTerm string, FinancedPayment string, PaymentFrequency string,
    ServiceContracts struct<ServiceContract:array<struct<{_CONTRACT_SCHEMA}>>>,
    SalesPersons struct<SalesPerson:array<struct<SalesPersonID:string, SalesPersonName:string>>>,
    TradeIns struct<TradeIn:array<struct<VIN:string, TradeMake:string, TradeModel:string, TradeYear:string>>>"""
_APPOINTMENT_SCHEMA = """
    AppointmentNumber string, AppointmentDateTime string, OpenTransactionDate string, CustomerKey string, VIN string,
    Details struct<AppointmentDetail:array<struct<LineType:string, LaborOpCode:string>>>"""
_DESCRIPTION_LINES = [f"Description{line_no}" for line_no in range(1, 5)]
_OP_CODE_SCHEMA = ", ".join(
    f"{element} string" for element in ("OperationCode", *_DESCRIPTION_LINES)
)

ColumnMap = Mapping[str, Column]


def format_order_bundles(files: DataFrame) -> DataFrame:
    """Extract repair orders from bundles and aggregate their line items into totals."""
    bundles = _parse_bundles(
        files, "root_repair_orders:array<string>, ro_details:map<string,string>"
    )
    columns = {
        "ro_no": empty_to_null("xml.RepairOrderNumber"),
        "customer_no": empty_to_null("xml.CustomerKey"),
        "open_date": to_date("xml.OpenDate", _DATE_FORMAT),
        "close_date": to_date("xml.CloseDate", _DATE_FORMAT),
        "total_amount": to_number("xml.TotalSale"),
        "pay_types": empty_to_null("xml.PaymentMethod"),
    }
    orders = _extract_entries(bundles, "root_repair_orders", _ORDER_SCHEMA, columns)
    orders = _join_bundle_member(
        orders,
        bundles,
        "ro_details",
        "ro_no",
        _ORDER_DETAILS_SCHEMA,
        _compute_order_totals(col("xml.Detail")),
    )
    amount_columns = [
        "consumer_amount",
        "warranty_amount",
        "internal_amount",
        "order_cost",
    ]
    return orders.fillna(0, amount_columns).withColumn(
        "op_codes", lists.null_to_empty_array("op_codes")
    )


def format_sale_bundles(files: DataFrame) -> DataFrame:
    """Extract deals from bundles and join their details and co-buyer."""
    bundles = _parse_bundles(
        files, "root_deals:array<string>, deals_details:map<string,string>"
    )
    header_columns = {
        "deal_id": "xml.DealNumber",
        "sale_date": "xml.DealDate",
        "customer_no": "xml.BuyerCustomerNumber",
    }
    sales = _extract_entries(
        bundles,
        "root_deals",
        _DEAL_SCHEMA,
        VEHICLE_SALE_ZONE.typed(header_columns, _DATE_FORMAT),
        omit=["mileage"],
    )
    sales = _join_bundle_member(
        sales,
        bundles,
        "deals_details",
        "deal_id",
        _DEAL_DETAILS_SCHEMA,
        _extract_deal_details(col("xml")),
    )
    customer_columns = _cast_elements(CUSTOMER_ELEMENTS)
    cobuyer_columns = {
        f"cobuyer_{name}": customer_columns[name]
        for name in ("first_name", "last_name", "email")
    }
    return _join_bundle_member(
        sales, bundles, "customers", "cobuyer_no", _CUSTOMER_SCHEMA, cobuyer_columns
    )


def format_appointment_bundles(files: DataFrame) -> DataFrame:
    """Extract appointments from bundles, with their operation codes and descriptions."""
    bundles = _parse_bundles(
        files, "root_appointments:array<string>, op_codes:array<string>"
    )
    slot_datetime = regexp_extract(
        "xml.AppointmentDateTime", r"\A[0-9]{8}(?:[01][0-9]|2[0-3])[0-5][0-9]\z", 0
    )
    slot_date = to_date(substring(slot_datetime, 1, 8), _DATE_FORMAT)
    columns = {
        "appointment_no": empty_to_null("xml.AppointmentNumber"),
        "customer_no": empty_to_null("xml.CustomerKey"),
        "slot_date": slot_date,
        "slot_time": when(
            slot_date.isNotNull(),
            regexp_replace(slot_datetime, r".{8}(..)(..)", "$1:$2:00"),
        ),
        "created_at": utc_midnight(to_date("xml.OpenTransactionDate", _DATE_FORMAT)),
        "codes": _extract_op_codes(col("xml.Details.AppointmentDetail")),
    }
    appointments = materialize(
        _extract_entries(bundles, "root_appointments", _APPOINTMENT_SCHEMA, columns)
    )

    parsed_op_codes = with_computed(
        explode_records(bundles, "document.op_codes"),
        xml=parse_xml("record", _OP_CODE_SCHEMA),
    )
    description = strip(
        concat_ws(" ", *[empty_to_null(f"xml.{line}") for line in _DESCRIPTION_LINES])
    )
    op_code_lookup = parsed_op_codes.select(
        "file_id",
        "position",
        *alias_columns({"op_code": "xml.OperationCode", "text": description}),
    )
    op_code_lookup = last_per_key(
        op_code_lookup, ["file_id", "op_code"], ["position"]
    ).drop("position")
    appointment_op_codes = appointments.select(
        "file_id", "position", posexplode("codes").alias("pos", "op_code")
    )
    operation = make_struct(op_code="op_code", op_desc=null_to_empty("text"))
    enriched_op_codes = lookup_join(
        appointment_op_codes, op_code_lookup, ["file_id", "op_code"]
    ).groupBy("file_id", "position")
    enriched_op_codes = enriched_op_codes.agg(
        lists.collect_in_order(operation, "pos").alias("op_codes")
    )
    joined = appointments.drop("codes").join(
        enriched_op_codes, ["file_id", "position"], "left"
    )
    return joined.withColumn("op_codes", lists.null_to_empty_array("op_codes"))


def repair_order_bundle_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest bundled repair orders into the unified zone, with labor and parts totalled by payer.

    Reads the `ro_bundle` feed. Malformed orders are quarantined, whereas malformed details, customers
    and vehicles are treated as missing. Returns the new orders.
    """
    files = read_feed(spark, source, "ro_bundle", landed, folder)
    return REPAIR_ORDER_ZONE.ingest(
        "ro_bundle", files, format_order_bundles, target
    ).selectExpr(
        "file_id",
        "position",
        "ro_no",
        "open_date",
        "total_amount",
        "consumer_amount",
        "warranty_amount",
        "internal_amount",
        "order_cost",
        "op_codes.op_code AS op_codes",
        "last_name",
        "email_optin",
        "warranty_end",
    )


def vehicle_sale_bundle_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest bundled deals into the unified zone, with their financing, co-buyer and first trade-in.

    Reads the `sale_bundle` feed. Payments are normalized to monthly amounts, and a lease's annual mileage
    allowance is converted to a full-term limit. Returns the new sales.
    """
    files = read_feed(spark, source, "sale_bundle", landed, folder)
    return VEHICLE_SALE_ZONE.ingest("sale_bundle", files, format_sale_bundles, target)


def appointment_bundle_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest bundled appointments into the unified zone, looking up operation descriptions in the same bundle.

    Reads the `appointment_bundle` feed, and returns the new appointments with their customers and
    vehicles.
    """
    files = read_feed(spark, source, "appointment_bundle", landed, folder)
    return APPOINTMENT_ZONE.ingest(
        "appointment_bundle", files, format_appointment_bundles, target
    )


def _parse_bundles(files: DataFrame, fields_ddl: str) -> DataFrame:
    schema = f"struct<{fields_ddl}, customers:map<string,string>, vehicles:map<string,string>>"
    return materialize(parse_json_documents(files, schema))


def _extract_entries(
    bundles: DataFrame,
    array_field: str,
    schema: str,
    columns: ColumnMap,
    omit: Sequence[str] = (),
) -> DataFrame:
    """Explode the records in `array_field`, select `columns` from their parsed `xml`, and join customer and vehicle.

    `omit` lists vehicle columns to exclude because the caller has a better source for them.
    """
    exploded = repartition_if_small(
        explode_records(bundles, f"document.{array_field}"), "file_id", "position"
    )
    entries = validate_rows(
        with_computed(exploded, xml=parse_xml("record", schema)),
        malformed_record=col("xml").isNull(),
    )
    raw = when(col("reason").isNotNull(), col("record"))
    entries = entries.select(
        *RECORD_METADATA_COLUMNS,
        *alias_columns({"raw": raw, "vin": empty_to_null("xml.VIN"), **columns}),
    )
    customer_columns = _cast_elements(CUSTOMER_ELEMENTS)
    customer_columns |= {
        flag: is_true(col("xml")[element] == "Y")
        for flag, element in CONSENT_ELEMENTS.items()
    }
    vehicle_columns = _cast_elements(
        {
            name: element
            for name, element in VEHICLE_ELEMENTS.items()
            if name not in omit
        }
    )
    vehicle_columns["warranty_end"] = plus_months(
        to_date("xml.DateInService", _DATE_FORMAT), to_int("xml.WarrantyMonths")
    )
    entries = _join_bundle_member(
        entries, bundles, "customers", "customer_no", _CUSTOMER_SCHEMA, customer_columns
    )
    return _join_bundle_member(
        entries, bundles, "vehicles", "vin", _VEHICLE_SCHEMA, vehicle_columns
    )


def _join_bundle_member(
    entries: DataFrame,
    bundles: DataFrame,
    map_field: str,
    join_key: str,
    schema: str,
    columns: ColumnMap,
) -> DataFrame:
    """Join `columns` from the matching XML fragment in each entry's bundle; malformed fragments are treated as missing."""
    raw_fragments = repartition_if_small(
        bundles.select(
            "file_id", explode(f"document.{map_field}").alias(join_key, "text")
        ),
        "file_id",
        join_key,
    )
    fragments = with_computed(raw_fragments, xml=parse_xml("text", schema)).where(
        "xml IS NOT NULL"
    )
    return lookup_join(
        entries,
        fragments.select("file_id", join_key, *alias_columns(columns)),
        ["file_id", join_key],
    )


def _cast_elements(elements: Mapping[str, str]) -> dict[str, Column]:
    """Cast customer or vehicle `xml` elements to their unified types, which are the same in all three zones."""
    return REPAIR_ORDER_ZONE.typed(
        {name: f"xml.{element}" for name, element in elements.items()}
    )


def _extract_op_codes(lines: Column) -> Column:
    """The operation codes among labor lines; lines of other types are remarks."""
    return lists.filter_non_empty(
        F.filter(lines, lambda line: line["LineType"] == "A")["LaborOpCode"]
    )


def _extract_deal_details(deal: Column) -> ColumnMap:
    salesperson = lists.first(deal["SalesPersons"]["SalesPerson"])
    trade_in = lists.first(deal["TradeIns"]["TradeIn"])
    string_columns = {
        **{name: deal[element] for name, element in DEAL_ELEMENTS.items()},
        "finance_term": when(deal["RecordType"] == "L", deal["LeaseTerm"]).otherwise(
            deal["RetailTerm"]
        ),
        "salesperson_id": salesperson["SalesPersonID"],
        "salesperson_name": salesperson["SalesPersonName"],
        "trade_in_vin": trade_in["VIN"],
        "trade_in_make": trade_in["TradeMake"],
        "trade_in_model": trade_in["TradeModel"],
        "trade_in_year": trade_in["TradeYear"],
    }
    contracts = lists.null_to_empty_array(deal["ServiceContracts"]["ServiceContract"])

    def parse_contract(contract: Column) -> Column:
        return build_contract_struct(
            _DATE_FORMAT,
            **{name: contract[element] for name, element in CONTRACT_ELEMENTS.items()},
        )

    payments_per_month = coalesce(
        recode(deal["PaymentFrequency"], PAYMENTS_PER_MONTH), lit(1)
    )
    return VEHICLE_SALE_ZONE.typed(string_columns, _DATE_FORMAT) | {
        "monthly_payment": to_number(deal["FinancedPayment"]) * payments_per_month,
        "lease_mileage_limit": to_number(deal["MilesYearAllow"])
        * to_number(deal["LeaseTerm"])
        / 12,
        "contract_names": contracts["ContractName"],
        "contracts": transform(contracts, parse_contract),
        "has_service_contract": size(contracts) > 0,
    }


def _compute_order_totals(details: Column) -> ColumnMap:
    labor = lists.flat_map(details, lambda detail: detail["LaborDetails"]["Labor"])
    parts = lists.flat_map(details, lambda detail: detail["PartLines"]["PartLine"])

    def build_labor_charge(line: Column) -> Column:
        payer = recode(line["LinePaymentMethod"], LABOR_PAYERS)
        return make_struct(
            payer=payer,
            amount=to_number(line["LaborAmount"]),
            cost=to_number(line["LaborCost"]),
        )

    def build_part_charge(line: Column) -> Column:
        payer = recode(line["TransGroup"], PART_PAYERS)
        quantity = to_number(line["Quantity"])
        price = to_number(line["NetPrice"])
        cost = to_number(line["Cost"])
        return make_struct(payer=payer, amount=price * quantity, cost=cost * quantity)

    charges = concat(
        transform(labor, build_labor_charge), transform(parts, build_part_charge)
    )

    def sum_charges(measure: str, *payers: str) -> Column:
        return null_to_zero(
            sum_non_null(
                F.filter(charges, lambda charge: charge["payer"].isin(*payers))[measure]
            )
        )

    return {
        **{
            f"{payer}_amount": sum_charges("amount", payer)
            for payer in LABOR_PAYERS.values()
        },
        "order_cost": sum_charges("cost", *LABOR_PAYERS.values()),
        "op_codes": transform(
            _extract_op_codes(labor),
            lambda code: make_struct(op_code=code, op_desc=expr("string(NULL)")),
        ),
    }
