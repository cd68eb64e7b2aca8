"""Ingest a partner's XML feeds of repair orders, closed deals and appointments, which share a common envelope."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    concat_ws,
    expr,
    size,
    transform,
    when,
)

from forecourt.functions import lists
from forecourt.functions.base import is_true, alias_columns, make_struct
from forecourt.functions.numbers import sum_non_null, to_number
from forecourt.functions.text import (
    is_non_empty,
    first_non_empty,
    null_to_empty,
    empty_to_null,
)
from forecourt.functions.times import parse_iso_instant, to_date
from forecourt.operators.rules import validate_rows
from forecourt.plans.dms.appointments import derive_change_times
from forecourt.plans.dms.catalog import (
    APPOINTMENT_ZONE,
    REPAIR_ORDER_ZONE,
    VEHICLE_SALE_ZONE,
)
from forecourt.plans.zones import Zone
from forecourt.sources.documents import (
    RECORD_METADATA_COLUMNS,
    explode_records,
    parse_xml_documents,
)
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.tables import read_feed

_DATE_FORMAT = "MM/dd/yyyy"
_ENVELOPE_SCHEMA = """
    ApplicationArea struct<
        CreationDateTime:string, Sender:struct<DealerNumber:string, StoreNumber:string, AreaNumber:string>>"""
_CONTACT_SCHEMA = """struct<
    _NameRecId:string, _FirstName:string, _LastName:string, Address:array<struct<_Zip:string>>,
    Phone:array<struct<_Type:string, _Num:string>>, Email:array<struct<_MailTo:string>>>"""
_OPERATIONS_SCHEMA = "array<struct<_OpCode:string, _OpCodeDesc:string>>"
_VEHICLE_SCHEMA = """struct<
    _Vin:string, _VehicleMake:string, _MakeName:string, _Carline:string, _VehicleYr:string,
    VehicleDetail:struct<_OdomReading:string, _NewUsed:string>>"""
_SERVICED_VEHICLE_SCHEMA = f"""struct<
    Vehicle:{_VEHICLE_SCHEMA},
    VehicleServInfo:struct<
        _StockID:string, _LastRONo:string, _LastRODate:string, _FactoryWarrExpDate:string,
        VehExtWarranty:array<struct<_ContractNo:string, _ContractName:string>>>>"""
_REPAIR_ORDER_SCHEMA = f"""struct<
    RoRecord:struct<
        Rogen:struct<
            _RoNo:string, _RoCreateDate:string, _AdvName:string, _Vin:string, _MileageIn:string,
            _CustRoTotalAmt:string, _WarrRoTotalAmt:string, _IntrRoTotalAmt:string,
            RoCommentInfo:array<struct<_RoComment:string>>, TechRecommends:array<struct<_TechRecommend:string>>>,
        Rolabor:struct<OpCodeLaborInfo:{_OPERATIONS_SCHEMA}, RoAmts:array<struct<_PayType:string>>>>,
    ServVehicle:{_SERVICED_VEHICLE_SCHEMA},
    CustRecord:struct<ContactInfo:{_CONTACT_SCHEMA}>>"""
_DEAL_SCHEMA = f"""struct<
    Buyer:struct<CustRecord:struct<ContactInfo:{_CONTACT_SCHEMA}, CustPersonal:array<struct<_OptOut:string>>>>,
    FIDealFin:struct<
        _CloseDealDate:string, _DeliveryDate:string, _Category:string,
        WarrantyInfo:array<struct<ServiceCont:array<struct<_ServContYN:string>>>>,
        TradeIn:array<struct<_ActualCashValue:string, _Payoff:string>>,
        FinanceInfo:struct<
            _EnteredRate:string, _Term:string, _AmtFinanced:string, LeaseSpec:struct<_EstDrvYear:string>>,
        TransactionVehicle:struct<
            _VehCost:string, _MSRP:string, _Discount:string, _DaysInStock:string, _StockID:string, Vehicle:{_VEHICLE_SCHEMA}>,
        Recap:struct<Reserves:struct<_VehicleGross:string>>>>"""
_APPOINTMENT_SCHEMA = f"""struct<
    _ApptNo:string, _TransType:string,
    AppointmentTime:struct<DateTimeStamp:struct<_Date:string, _Time:string>>,
    OutsideApptSrc:struct<_Appointment:string>,
    RODetail:struct<_RONo:string, Operation:{_OPERATIONS_SCHEMA}>,
    ServVehicle:{_SERVICED_VEHICLE_SCHEMA},
    CustRecord:struct<ContactInfo:{_CONTACT_SCHEMA}>>"""

# Map output column names to XML paths for fields that only need a cast. XML attributes are prefixed with '_'.
ORDER_PATHS = {
    "close_date": "ServVehicle.VehicleServInfo._LastRODate",
    "mileage": "RoRecord.Rogen._MileageIn",
    "stock_no": "ServVehicle.VehicleServInfo._StockID",
    "make": "ServVehicle.Vehicle._VehicleMake",
    "model": "ServVehicle.Vehicle._Carline",
    "model_year": "ServVehicle.Vehicle._VehicleYr",
}
SALE_PATHS = {
    "deal_type": "FIDealFin._Category",
    "delivery_date": "FIDealFin._DeliveryDate",
    "listed_price": "FIDealFin.Recap.Reserves._VehicleGross",
    "amount_financed": "FIDealFin.FinanceInfo._AmtFinanced",
    "apr": "FIDealFin.FinanceInfo._EnteredRate",
    "finance_term": "FIDealFin.FinanceInfo._Term",
    "miles_per_year": "FIDealFin.FinanceInfo.LeaseSpec._EstDrvYear",
    "msrp": "FIDealFin.TransactionVehicle._MSRP",
    "adjustment": "FIDealFin.TransactionVehicle._Discount",
    "days_in_stock": "FIDealFin.TransactionVehicle._DaysInStock",
    "stock_no": "FIDealFin.TransactionVehicle._StockID",
    "model": "FIDealFin.TransactionVehicle.Vehicle._Carline",
    "model_year": "FIDealFin.TransactionVehicle.Vehicle._VehicleYr",
    "mileage": "FIDealFin.TransactionVehicle.Vehicle.VehicleDetail._OdomReading",
    "new_or_used": "FIDealFin.TransactionVehicle.Vehicle.VehicleDetail._NewUsed",
}
APPOINTMENT_PATHS = {
    "last_ro_no": "ServVehicle.VehicleServInfo._LastRONo",
    "last_ro_date": "ServVehicle.VehicleServInfo._LastRODate",
    "warranty_end": "ServVehicle.VehicleServInfo._FactoryWarrExpDate",
    "stock_no": "ServVehicle.VehicleServInfo._StockID",
    "make": "ServVehicle.Vehicle._MakeName",
    "model": "ServVehicle.Vehicle._Carline",
    "model_year": "ServVehicle.Vehicle._VehicleYr",
    "mileage": "ServVehicle.Vehicle.VehicleDetail._OdomReading",
}


def format_xml_orders(files: DataFrame) -> DataFrame:
    """Parse XML files into one row per repair order."""
    order = col("record.RoRecord.Rogen")
    labor = col("record.RoRecord.Rolabor")
    payer_amounts = {
        "consumer_amount": to_number(order["_CustRoTotalAmt"]),
        "warranty_amount": to_number(order["_WarrRoTotalAmt"]),
        "internal_amount": to_number(order["_IntrRoTotalAmt"]),
    }
    columns = {
        "ro_no": empty_to_null(order["_RoNo"]),
        "vin": empty_to_null(order["_Vin"]),
        "open_date": to_date(order["_RoCreateDate"], _DATE_FORMAT),
        "advisor_name": empty_to_null(order["_AdvName"]),
        "total_amount": sum_non_null(array(*payer_amounts.values())),
        "pay_types": empty_to_null(
            array_join(lists.sorted_distinct(labor["RoAmts"]["_PayType"]), ",")
        ),
        "op_codes": _parse_operations(labor["OpCodeLaborInfo"]),
        "concerns": empty_to_null(
            array_join(
                lists.filter_non_empty(order["RoCommentInfo"]["_RoComment"]), ","
            )
        ),
        "recommendations": lists.filter_non_empty(
            order["TechRecommends"]["_TechRecommend"]
        ),
        **payer_amounts,
        **_typed_columns(REPAIR_ORDER_ZONE, ORDER_PATHS),
        **_consumer_columns(col("record.CustRecord.ContactInfo")),
    }
    return _parse_envelope_records(files, "RepairOrder", _REPAIR_ORDER_SCHEMA).select(
        *RECORD_METADATA_COLUMNS, "dms_id", *alias_columns(columns)
    )


def format_xml_sales(files: DataFrame) -> DataFrame:
    """Parse XML files into one row per closed deal."""
    buyer = col("record.Buyer.CustRecord")
    deal = col("record.FIDealFin")
    vehicle = deal["TransactionVehicle"]
    trade_ins = deal["TradeIn"]
    contracts = lists.flat_map(
        deal["WarrantyInfo"], lambda warranty: warranty["ServiceCont"]
    )
    opt_outs = buyer["CustPersonal"]["_OptOut"]
    columns = {
        "sale_date": to_date(deal["_CloseDealDate"], _DATE_FORMAT),
        "vin": empty_to_null(vehicle["Vehicle"]["_Vin"]),
        "make": empty_to_null(vehicle["Vehicle"]["_VehicleMake"]),
        "vehicle_cost": to_number(vehicle["_VehCost"]),
        "trade_in_value": sum_non_null(
            transform(trade_ins["_ActualCashValue"], to_number)
        ),
        "trade_payoff": sum_non_null(transform(trade_ins["_Payoff"], to_number)),
        "has_service_contract": is_true(array_contains(contracts["_ServContYN"], "Y")),
        "optin": when(size(opt_outs) > 0, ~is_true(array_contains(opt_outs, "Y"))),
        **_typed_columns(VEHICLE_SALE_ZONE, SALE_PATHS),
        **_consumer_columns(buyer["ContactInfo"]),
    }
    return _parse_envelope_records(files, "FIDeal", _DEAL_SCHEMA).select(
        *RECORD_METADATA_COLUMNS, "dms_id", *alias_columns(columns)
    )


def format_xml_appointments(files: DataFrame) -> DataFrame:
    """Parse XML files into one row per appointment."""
    slot = col("record.AppointmentTime.DateTimeStamp")
    vehicle = col("record.ServVehicle")
    warranties = F.filter(
        lists.null_to_empty_array(vehicle["VehicleServInfo"]["VehExtWarranty"]),
        lambda warranty: is_non_empty(warranty["_ContractNo"])
        | is_non_empty(warranty["_ContractName"]),
    )
    columns = {
        "appointment_no": empty_to_null("record._ApptNo"),
        "converted_ro_no": empty_to_null("record.RODetail._RONo"),
        "vin": empty_to_null(vehicle["Vehicle"]["_Vin"]),
        "slot_date": to_date(slot["_Date"], _DATE_FORMAT),
        "slot_time": empty_to_null(slot["_Time"]),
        "op_codes": _parse_operations(col("record.RODetail.Operation")),
        "contracts": transform(
            warranties,
            lambda warranty: make_struct(
                contract_no=empty_to_null(warranty["_ContractNo"]),
                contract_name=empty_to_null(warranty["_ContractName"]),
                expiration_miles=expr("string(NULL)"),
            ),
        ),
        "booked_through": when(
            is_non_empty("record.OutsideApptSrc._Appointment"), "External"
        ),
        **derive_change_times(col("record._TransType"), col("sent_at")),
        **_typed_columns(APPOINTMENT_ZONE, APPOINTMENT_PATHS),
        **_consumer_columns(col("record.CustRecord.ContactInfo")),
    }
    return _parse_envelope_records(
        files, "ServAppointment", _APPOINTMENT_SCHEMA
    ).select(*RECORD_METADATA_COLUMNS, "dms_id", *alias_columns(columns))


def repair_order_xml_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest XML repair orders into the unified zone, totaling the consumer, warranty and internal amounts.

    Reads the `ro_xml` feed, with or without namespace prefixes. Files that are unparseable or have no
    sender are quarantined. Returns the new orders.
    """
    files = read_feed(spark, source, "ro_xml", landed, folder)
    return REPAIR_ORDER_ZONE.ingest(
        "ro_xml", files, format_xml_orders, target
    ).selectExpr(
        "file_id",
        "position",
        "dms_id",
        "ro_no",
        "vin",
        "open_date",
        "total_amount",
        "pay_types",
        "op_codes.op_code AS op_codes",
        "cell_phone",
        "home_phone",
        "email_optin",
    )


def vehicle_sale_xml_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest XML closed deals into the unified zone, with trade-in totals and the buyer's consent.

    Reads the `sale_xml` feed. `optin` is false if any of the buyer's `CustPersonal` records opts out,
    and null if there are no such records. Returns the new sales.
    """
    files = read_feed(spark, source, "sale_xml", landed, folder)
    return VEHICLE_SALE_ZONE.ingest("sale_xml", files, format_xml_sales, target).select(
        "file_id",
        "position",
        "dms_id",
        "sale_date",
        "vin",
        "vehicle_cost",
        "customer_no",
        "trade_in_value",
        "trade_payoff",
        "has_service_contract",
        "optin",
    )


def appointment_xml_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Ingest XML service appointments into the unified zone, using each file's creation time as the event time.

    Reads the `appointment_xml` feed. Updates and deletions count as reschedules and have a null
    `created_at`. Returns the new appointments with their operations and contracts.
    """
    files = read_feed(spark, source, "appointment_xml", landed, folder)
    return APPOINTMENT_ZONE.ingest(
        "appointment_xml", files, format_xml_appointments, target
    ).selectExpr(
        "file_id",
        "position",
        "appointment_no",
        "converted_ro_no",
        "vin",
        "slot_date",
        "slot_time",
        "rescheduled",
        "updated_at",
        "created_at",
        "op_codes.op_code AS op_codes",
        "transform(contracts, contract -> struct(contract.contract_no, contract.contract_name)) AS contracts",
    )


def _parse_envelope_records(
    files: DataFrame, record_tag: str, record_schema: str
) -> DataFrame:
    """Explode XML files into records with `dms_id` and `sent_at` from the envelope, rejecting files with no sender."""
    documents = parse_xml_documents(
        files, f"{_ENVELOPE_SCHEMA}, {record_tag} array<{record_schema}>"
    )
    envelope = col("document.ApplicationArea")
    sender_ids = [
        envelope["Sender"][field]
        for field in ("StoreNumber", "AreaNumber", "DealerNumber")
    ]
    return explode_records(
        validate_rows(documents, no_sender=first_non_empty(*sender_ids).isNull()),
        f"document.{record_tag}",
        dms_id=concat_ws("_", *[null_to_empty(sender_id) for sender_id in sender_ids]),
        sent_at=parse_iso_instant(envelope["CreationDateTime"]),
    )


def _typed_columns(zone: Zone, paths: dict[str, str]) -> dict[str, Column]:
    return zone.typed(
        {name: f"record.{path}" for name, path in paths.items()}, _DATE_FORMAT
    )


def _consumer_columns(contact: Column) -> dict[str, Column]:
    def get_phone(phone_type: str) -> Column:
        return empty_to_null(
            lists.find_last(
                contact["Phone"], lambda entry: entry["_Type"] == phone_type
            )["_Num"]
        )

    email = lists.first(contact["Email"])["_MailTo"]
    return {
        "customer_no": empty_to_null(contact["_NameRecId"]),
        "first_name": empty_to_null(contact["_FirstName"]),
        "last_name": empty_to_null(contact["_LastName"]),
        "cell_phone": get_phone("C"),
        "home_phone": get_phone("H"),
        "postal_code": empty_to_null(lists.first(contact["Address"])["_Zip"]),
        # When a customer opts out of email, the field holds a free-text note instead of an address.
        "email": when(email.contains("@"), email),
        "email_optin": when(size(contact["Email"]) > 0, is_true(email.contains("@"))),
    }


def _parse_operations(operations: Column) -> Column:
    return transform(
        lists.null_to_empty_array(operations),
        lambda op: make_struct(
            op_code=empty_to_null(op["_OpCode"]),
            op_desc=empty_to_null(op["_OpCodeDesc"]),
        ),
    )
