"""Unified schemas for dealer management system (DMS) records."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring

from forecourt.functions.base import make_struct
from forecourt.functions.numbers import to_number
from forecourt.functions.text import null_to_empty, empty_to_null
from forecourt.functions.times import ISO_DATE, to_date
from forecourt.plans.zones import Zone

MAX_OP_CODE_LENGTH = 255
MAX_OP_DESC_LENGTH = 305
# Mileage threshold used with vehicle age to infer new/used status when a feed doesn't provide it.
NEW_VEHICLE_MILES = 3000

CONSUMER_SCHEMA = """
    customer_no string, first_name string, last_name string, email string, cell_phone string, home_phone string,
    address string, city string, state string, postal_code string,
    email_optin boolean, phone_optin boolean, mail_optin boolean, sms_optin boolean, optin boolean"""
VEHICLE_SCHEMA = """
    vin string, stock_no string, oem_name string, make string, model string, model_year int, mileage bigint,
    new_or_used string, warranty_end date"""
_OP_CODES_SCHEMA = "op_codes array<struct<op_code:string, op_desc:string>>"
CONTRACT_SCHEMA = """
    contract_no string, contract_name string, start_date date, amount double, cost double, deductible double,
    expiration_months string, expiration_miles string"""

REPAIR_ORDER_ZONE = Zone(
    "unified_repair_orders",
    {
        "dealer": "dms_id string",
        "service_repair_order": """
            ro_no string, open_date date, close_date date, opened_at timestamp, closed_at timestamp,
            advisor_name string, total_amount double, consumer_amount double, warranty_amount double,
            internal_amount double, order_cost double, pay_types string, concerns string,
            recommendations array<string>""",
        "consumer": CONSUMER_SCHEMA,
        "vehicle": VEHICLE_SCHEMA,
        "op_codes": _OP_CODES_SCHEMA,
    },
)

VEHICLE_SALE_ZONE = Zone(
    "unified_vehicle_sales",
    {
        "dealer": "dms_id string",
        "vehicle_sale": """
            deal_id string, deal_type string, sale_date date, delivery_date date, days_in_stock int,
            listed_price double, msrp double, adjustment double, vehicle_cost double, sales_tax double,
            profit double, trade_in_value double, trade_payoff double, has_service_contract boolean,
            payment_type string, amount_financed double, apr double, finance_term int, monthly_payment double,
            first_payment date, payoff_date date, residual_value double, miles_per_year int,
            lease_mileage_limit double, salesperson_id string, salesperson_name string""",
        "consumer": CONSUMER_SCHEMA,
        "cobuyer": "cobuyer_no string, cobuyer_first_name string, cobuyer_last_name string, cobuyer_email string",
        "vehicle": VEHICLE_SCHEMA,
        "trade_in": "trade_in_vin string, trade_in_make string, trade_in_model string, trade_in_year int",
        "service_contracts": f"contract_names array<string>, contracts array<struct<{CONTRACT_SCHEMA}>>",
    },
)

APPOINTMENT_ZONE = Zone(
    "unified_appointments",
    {
        "dealer": "dms_id string",
        "appointment": """
            appointment_no string, converted_ro_no string, slot_date date, slot_time string, rescheduled boolean,
            updated_at timestamp, created_at timestamp, booked_through string, reason_code string,
            comments string, last_ro_no string, last_ro_date date""",
        "consumer": CONSUMER_SCHEMA,
        "vehicle": VEHICLE_SCHEMA,
        "op_codes": _OP_CODES_SCHEMA,
        "service_contracts": """
            contracts array<struct<contract_no:string, contract_name:string, expiration_miles:string>>""",
    },
)


def cut(text: Column, max_length: int) -> Column:
    """Truncate text to `max_length` to fit the target column, replacing null with an empty string."""
    return substring(null_to_empty(text), 1, max_length)


def build_contract_struct(date_format: str = ISO_DATE, **texts: Column) -> Column:
    """Build a `CONTRACT_SCHEMA` struct from the string columns in `texts`; fields the source lacks are null."""

    def get_field(name: str) -> Column:
        return texts.get(name, lit(None).cast("string"))

    return make_struct(
        **{
            name: empty_to_null(get_field(name))
            for name in ("contract_no", "contract_name")
        },
        start_date=to_date(get_field("start_date"), date_format),
        **{
            name: to_number(get_field(name))
            for name in ("amount", "cost", "deductible")
        },
        **{
            name: empty_to_null(get_field(name))
            for name in ("expiration_months", "expiration_miles")
        },
    )
