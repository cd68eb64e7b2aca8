"""Extract the sold vehicle, buyers, trade-in and service contracts from nested deal records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    size,
    transform,
    when,
)

from forecourt.functions import lists
from forecourt.functions.base import alias_columns, recode, make_struct
from forecourt.functions.numbers import null_to_zero, sum_non_null
from forecourt.functions.text import is_non_empty, matches_keyword
from forecourt.functions.times import to_date, utc_date
from forecourt.operators.mapping import with_computed
from forecourt.plans.dms.catalog import VEHICLE_SALE_ZONE, build_contract_struct
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.tables import read_table

RECORD_KEY = ["file_id", "record_no"]
# The DMS uses two spellings for the co-buyer role.
PARTY_ROLES = {"buyer": ["BUYER"], "cobuyer": ["COBUYER", "CO_BUYER"]}
# Sentinel customer number meaning "no co-buyer".
PLACEHOLDER_CUSTOMER_ID = "0"


def sold_vehicle() -> Column:
    """Return the sold vehicle, which is the last in the deal's list of considered vehicles."""
    return lists.find_last("vehicles")


def get_party(role: str) -> Column:
    """Return the deal's first customer with the given role, a key of `PARTY_ROLES`."""
    return lists.first(
        "customers", lambda customer: customer["party_role"].isin(PARTY_ROLES[role])
    )


def get_non_business_party(role: str) -> Column:
    """Return the buyer or co-buyer, or null for a business, since businesses are not consumers."""
    customer = get_party(role)
    return when(~matches_keyword(customer["customer_type"], "BUSINESS"), customer)


def service_contracts() -> Column:
    """Filter the deal's products to service contracts."""
    return F.filter(
        lists.null_to_empty_array("products"),
        lambda product: matches_keyword(product["disclosure_type"], "SERVICE_CONTRACT"),
    )


def map_consumer_columns(customer: Column) -> dict[str, Column]:
    """Map a deal's customer struct to the unified column names."""

    def get_phone(phone_type: str) -> Column:
        return lists.find_last(
            customer["phones"],
            lambda p: matches_keyword(p["phone_type"], phone_type)
            & is_non_empty(p["phone_no"]),
        )

    return {
        "customer_no": customer["customer_no"],
        "first_name": customer["first_name"],
        "last_name": customer["last_name"],
        "email": lists.first(customer["emails"]),
        "cell_phone": get_phone("MOBILE")["phone_no"],
        "home_phone": get_phone("HOME")["phone_no"],
        "email_optin": matches_keyword(customer["email_marketing"], "YES"),
        "sms_optin": matches_keyword(customer["sms_marketing"], "YES"),
    }


def format_deals(deals: DataFrame) -> DataFrame:
    """Flatten deal records to the unified zone's schema and drop duplicate rows."""
    enriched_deals = with_computed(
        deals,
        vehicle=sold_vehicle(),
        trade_in=lists.first("trade_ins"),
        contracts=service_contracts(),
        buyer=get_non_business_party("buyer"),
        cobuyer=get_non_business_party("cobuyer"),
    )

    def get_price(price_type: str) -> Column:
        return lists.find_last(
            "vehicle.prices",
            lambda p: matches_keyword(p["price_type"], price_type) & (p["amount"] != 0),
        )["amount"]

    def to_contract(product: Column) -> Column:
        return build_contract_struct(contract_name=product["name"]).withField(
            "amount", product["price"]
        )

    columns = {
        "position": "record_no",
        "reason": lit(None).cast("string"),
        "sale_date": to_date("contract_date"),
        "delivery_date": coalesce(to_date("delivery_date"), to_date("promised_date")),
        "mileage": col("vehicle.odometer").cast("bigint"),
        "new_or_used": recode(lower("vehicle.stock_type"), {"new": "N", "used": "U"}),
        "listed_price": get_price("RETAIL_PRICE"),
        "msrp": get_price("MSRP"),
        "adjustment": when(
            col("vehicle").isNotNull(),
            null_to_zero(sum_non_null("vehicle.adjustments")),
        ),
        "trade_in_vin": "trade_in.vin",
        "trade_in_value": "trade_in.cash_value",
        "trade_payoff": "trade_in.payoff",
        "contract_names": "contracts.name",
        "contracts": transform("contracts", to_contract),
        "has_service_contract": size("contracts") > 0,
        "cobuyer_no": "cobuyer.customer_no",
        "cobuyer_first_name": "cobuyer.first_name",
        "cobuyer_last_name": "cobuyer.last_name",
        **map_consumer_columns(col("buyer")),
    }
    return enriched_deals.select(
        "file_id",
        "landed_at",
        "dealer_code",
        "deal_id",
        "payment.payment_type",
        "payment.amount_financed",
        "payment.apr",
        "vehicle.vin",
        "vehicle.make",
        "vehicle.model",
        "vehicle.model_year",
        *alias_columns(columns),
    ).distinct()


def extract_lookup_keys(deals: DataFrame) -> DataFrame:
    """Return the distinct lookup keys per dealer and day, with the number of records referencing each."""
    deals_with_keys = with_computed(
        deals,
        vin=sold_vehicle()["vin"],
        buyer=get_party("buyer")["customer_no"],
        cobuyer=get_party("cobuyer")["customer_no"],
    )
    valid_deals = deals_with_keys.where(
        is_non_empty("deal_id") & is_non_empty("vin") & is_non_empty("buyer")
    ).select(
        *RECORD_KEY,
        "dealer_code",
        utc_date("landed_at").alias("pull_date"),
        "deal_id",
        "vin",
        "buyer",
        "cobuyer",
    )
    cobuyer_key = when(
        ~col("cobuyer").isin(lit(""), lit(PLACEHOLDER_CUSTOMER_ID), col("buyer")),
        col("cobuyer"),
    )
    keys = [
        ("deal", "deal_id"),
        ("vehicle", "vin"),
        ("customer", "buyer"),
        ("customer", cobuyer_key),
    ]
    return (
        valid_deals.distinct()
        .select(
            "*",
            inline(
                array(
                    *[make_struct(kind=lit(kind), lookup_key=key) for kind, key in keys]
                )
            ),
        )
        .where("lookup_key IS NOT NULL")
        .groupBy("dealer_code", "pull_date", "kind", "lookup_key")
        .agg(count("*").alias("records"))
    )


def vehicle_sale_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Flatten deal records into vehicle sales for the unified zone.

    A deal's last vehicle is the one sold, and only its first trade-in is used. Buyer details are null
    for businesses. Reads `deal_records` and returns the new sales.
    """
    deals = read_table(spark, source, "deal_records", landed)
    return VEHICLE_SALE_ZONE.ingest(
        "deal_records", deals, format_deals, target
    ).selectExpr(
        "file_id",
        "position AS record_no",
        "sale_date",
        "delivery_date",
        "vin",
        "int(mileage) AS mileage",
        "new_or_used",
        "listed_price",
        "msrp",
        "adjustment",
        "trade_in_value",
        "trade_payoff",
        "contract_names",
        "has_service_contract",
        "customer_no AS buyer_no",
        "cobuyer_no",
    )


def deal_lookup_keys(
    spark: SparkSession, source: str, landed: LandingRange = ALL_TIME
) -> DataFrame:
    """List the distinct deal, vehicle and customer keys to fetch details for, per dealer and day.

    The DMS accepts one key per request, so keys shared across records are deduplicated.
    Records without a deal id, VIN or buyer are skipped.
    """
    return extract_lookup_keys(read_table(spark, source, "deal_records", landed))
