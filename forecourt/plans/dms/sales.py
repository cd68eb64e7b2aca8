"""Load deal records into the shared vehicle sales table and the deal consumers table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    posexplode,
    transform,
    when,
)

from forecourt.functions import lists
from forecourt.functions.base import alias_columns, make_struct
from forecourt.functions.times import to_date
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import anti_join
from forecourt.operators.merge import MergePolicy, merge_versions
from forecourt.operators.ordered import with_row_numbers
from forecourt.plans.dms.catalog import VEHICLE_SALE_ZONE
from forecourt.plans.dms.deals import (
    PARTY_ROLES,
    RECORD_KEY,
    map_consumer_columns,
    get_non_business_party,
    service_contracts,
    sold_vehicle,
)
from forecourt.sources.landing import ALL_TIME, SOURCE_ORDER, LandingRange
from forecourt.sources.links import get_active_links, join_dms_links
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.warehouse import Warehouse

# A deal missing its VIN or sale date can't be matched to later versions, so `only_for` holds a per-record fallback key.
SALE_KEY = ("link_id", "vin", "sale_date", "only_for")
SALE_COLUMNS = "link_id bigint, vin string, sale_date date, only_for string"
_RECORD_ORDER = ("landed_at", "file_id", "record_no")
SALE_ORDER = (*SOURCE_ORDER, "record_no")

VEHICLE_SALES = Table(
    "vehicle_sales",
    f"""link_id bigint, vin string, only_for string, source string, file_id bigint, record_no int, versions bigint,
    contract struct<name:string, price:double>, {VEHICLE_SALE_ZONE.tables["vehicle_sale"]}""",
    key=SALE_KEY,
)
SALE_COBUYERS = Table(
    "vehicle_sale_cobuyers",
    f"""{SALE_COLUMNS}, file_id bigint, record_no int, customer_no string, first_name string, last_name string,
    email string""",
)
SALE_TRADE_INS = Table(
    "vehicle_sale_trade_ins",
    f"{SALE_COLUMNS}, file_id bigint, record_no int, trade_in_vin string, cash_value double, payoff double",
)
SALE_CONTRACTS = Table(
    "vehicle_sale_contracts",
    f"{SALE_COLUMNS}, name string, price double",
    key=(*SALE_KEY, "name"),
)
DEAL_CONSUMERS = Table(
    "deal_consumers",
    """file_id bigint, record_no int, link_id bigint, party string, consumer_id bigint, customer_no string,
    first_name string, last_name string, email string, cell_phone string, home_phone string,
    email_optin boolean, sms_optin boolean""",
)
SALE_MERGE_POLICY = MergePolicy(
    first=["source", *RECORD_KEY],
    first_known=["contract"],
    latest_known=[
        "deal_id",
        "payment_type",
        "amount_financed",
        "apr",
        "trade_in_value",
    ],
    total=["versions"],
)


def sale_fallback_key(position_column: str) -> Column:
    return when(
        expr("vin IS NULL OR sale_date IS NULL"),
        concat_ws("/", "source", "file_id", position_column),
    )


def build_sale_versions(deals: DataFrame, links: DataFrame) -> DataFrame:
    """Deduplicate sales within each file, keeping the first record, and return one row per dealer link."""
    keyed_deals = deals.withColumns(
        {"vin": sold_vehicle()["vin"], "sale_date": to_date("contract_date")}
    )
    contracts = transform(
        service_contracts(), lambda product: product.dropFields("disclosure_type")
    )
    columns = {
        "source": lit("deal_records"),
        "cobuyer": get_non_business_party("cobuyer"),
        "trade_in": lists.first("trade_ins"),
        "trade_in_value": lists.first("trade_ins")["cash_value"],
        "contracts": contracts,
        "contract": lists.first(contracts),
        "versions": lit(1),
    }
    versions = keyed_deals.select(
        *_RECORD_ORDER,
        "dealer_code",
        "vin",
        "sale_date",
        "deal_id",
        "payment.*",
        *alias_columns(columns),
    )
    deduplicated = first_per_key(
        versions, ["file_id", "dealer_code", "vin", "sale_date"], ["record_no"]
    )
    return join_dms_links(
        deduplicated.withColumn("only_for", sale_fallback_key("record_no")), links
    )


def merge_deals(run: Run, deals: DataFrame, links: DataFrame) -> None:
    """Merge new deals into the sales table and its co-buyer, trade-in and contract child tables."""
    unlinked_deals = anti_join(
        deals, get_active_links(links, "dms"), ["dealer_code"]
    ).dropDuplicates(RECORD_KEY)
    run.quarantine(unlinked_deals.withColumn("reason", lit("unknown_dealer")))
    versions = run.stage(build_sale_versions(deals, links))
    run.merge(VEHICLE_SALES, versions, SALE_ORDER, SALE_MERGE_POLICY)

    cobuyers = versions.select(
        *SALE_KEY, *RECORD_KEY, *alias_columns(map_consumer_columns(col("cobuyer")))
    )
    run.append(
        SALE_COBUYERS,
        cobuyers.dropna(
            "all", subset=["customer_no", "first_name", "last_name", "email"]
        ),
    )
    trade_ins = versions.selectExpr(
        *SALE_KEY,
        *RECORD_KEY,
        "trade_in.vin AS trade_in_vin",
        "trade_in.cash_value",
        "trade_in.payoff",
    )
    run.append(
        SALE_TRADE_INS,
        trade_ins.dropna("all", subset=["trade_in_vin", "cash_value", "payoff"]),
    )
    contracts = versions.select(
        *SALE_KEY, *_RECORD_ORDER, posexplode("contracts")
    ).select("*", "col.*")
    run.insert_missing(
        SALE_CONTRACTS,
        first_per_key(contracts, SALE_CONTRACTS.key, [*_RECORD_ORDER, "pos"]),
    )


def extract_deal_consumers(deals: DataFrame, links: DataFrame) -> DataFrame:
    """Return each record's non-business buyer and co-buyer, with one row per party and dealer link."""
    parties = array(
        *[
            make_struct(party=lit(role), customer=get_non_business_party(role))
            for role in PARTY_ROLES
        ]
    )
    exploded_parties = deals.select(
        *_RECORD_ORDER, "dealer_code", inline(parties)
    ).where("customer IS NOT NULL")
    consumers = (
        exploded_parties.withColumns(map_consumer_columns(col("customer")))
        .drop("customer")
        .distinct()
    )
    return join_dms_links(consumers, links)


def read_current_sales(
    spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    """Read the sales stored in `target`, or compute them from all deals in `source` if no target is given."""
    if target:
        sales = Warehouse.existing(spark, target).read(VEHICLE_SALES)
    else:
        versions = build_sale_versions(
            read_table(spark, source, "deal_records"), read_links(spark, source)
        )
        sales = merge_versions(versions, SALE_KEY, SALE_ORDER, SALE_MERGE_POLICY)
    return sales.selectExpr(
        "link_id",
        "file_id",
        "record_no",
        "vin",
        "sale_date",
        "deal_id",
        "payment_type",
        "amount_financed",
        "apr",
        "trade_in_value",
        "contract.name AS contract_name",
        "versions",
    )


def vehicle_sale_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Upsert newly landed deals by link, VIN and sale date, filling in missing values from later versions.

    Reads `deal_records` and quarantines those without an active link. Writes `vehicle_sales` and its
    co-buyer, trade-in and service contract tables, and returns the sales.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("vehicle_sale_load") as run:
        deals = run.unseen_rows(
            read_table(spark, source, "deal_records", landed), ["file_id"], "record_no"
        )
        merge_deals(run, deals, read_links(spark, source, target))
    return read_current_sales(spark, source, warehouse.root)


def deal_consumer_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Append the buyers of newly landed deals to the consumer table, assigning gapless sequential ids.

    Consumers are never merged because DMS customer numbers are unreliable. Businesses are
    excluded. Writes and returns `deal_consumers`, and fails unless every row has a unique id.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("deal_consumer_load") as run:
        deals = read_table(spark, source, "deal_records", landed)
        deals = run.unseen_rows(deals, ["file_id"], "record_no", whole=False)
        consumers = run.stage(
            extract_deal_consumers(deals, read_links(spark, source, target))
        )
        numbered = with_row_numbers(
            consumers, [], ["landed_at", "file_id", "link_id", "party", "record_no"]
        )
        max_id = run.highest_id(DEAL_CONSUMERS, "consumer_id")
        written = run.append(
            DEAL_CONSUMERS, numbered.withColumn("consumer_id", col("row_no") + max_id)
        )
        run.expect_rows(written, consumers, "consumers")
        run.expect_rows(
            written, written.result().select("consumer_id").distinct(), "consumer ids"
        )
    return warehouse.read(DEAL_CONSUMERS).drop("first_name")
