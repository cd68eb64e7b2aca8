"""Resolve repair-order customers to dealers and backfill their consent flags, which the order feed omits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, size, struct, when

from forecourt.functions import lists
from forecourt.functions.base import is_true, alias_columns, make_struct
from forecourt.functions.text import is_non_empty, extract_labelled_digits
from forecourt.operators.batching import assign_batch_numbers
from forecourt.operators.dedupe import first_per_key, last_per_key
from forecourt.operators.joins import anti_join, lookup_join
from forecourt.operators.rules import filter_accepted
from forecourt.sources.documents import parse_json_documents
from forecourt.sources.landing import ALL_TIME, FILE_ORDER, LINE_ORDER, LandingRange
from forecourt.sources.links import join_dms_links, filter_links_by_domain
from forecourt.sources.tables import read_feed, read_links, read_table
from forecourt.storage.layouts import FolderOutput, Table
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

# The partner's channel name for each opt-in flag, and the defaults used until a lookup response has landed.
CHANNELS = {
    "email_optin": "email",
    "phone_optin": "call",
    "mail_optin": "postalMail",
    "sms_optin": "text",
}
DEFAULT_OPTINS = {
    "email_optin": True,
    "phone_optin": None,
    "mail_optin": None,
    "sms_optin": True,
}

CUSTOMERS = Table(
    "dms_customers",
    """link_id bigint, customer_no string, email_optin boolean, phone_optin boolean, mail_optin boolean,
    sms_optin boolean, optin_updated boolean, source_file_id bigint, dealer_code string""",
    key=("link_id", "customer_no"),
)
OPTIN_REQUESTS = FolderOutput("optin_requests", format="json")

_PREFERENCES_SCHEMA = ", ".join(
    f"`{channel}`:struct<serviceUpdates:boolean>" for channel in CHANNELS.values()
)
_LOOKUP_SCHEMA = f"struct<customerNo:string, results:array<struct<communicationPreferences:struct<{_PREFERENCES_SCHEMA}>>>>"


def get_first_preferences(files: DataFrame) -> DataFrame:
    """Return each customer's first parseable lookup response; `stated` is null if it has no results."""
    preferences = lists.first("document.results")["communicationPreferences"]
    flags = make_struct(
        **{
            flag: is_true(preferences[channel]["serviceUpdates"])
            for flag, channel in CHANNELS.items()
        }
    )
    columns = {
        "customer_no": "document.customerNo",
        "stated": when(size("document.results") > 0, flags),
    }
    lookups = filter_accepted(parse_json_documents(files, _LOOKUP_SCHEMA)).select(
        "dealer_code", *FILE_ORDER, *alias_columns(columns)
    )
    return first_per_key(lookups, ["dealer_code", "customer_no"], FILE_ORDER).drop(
        "landed_at"
    )


def resolve_customer_owners(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Each customer number with its `outcome`, and its dealer and latest details if it has just one owner."""
    details = struct(*LINE_ORDER, "first_name", "last_name", "email", "phones").alias(
        "details"
    )
    customer_lines = lines.where(is_non_empty("customer_no")).select(
        "customer_no", "dealer_code", *LINE_ORDER, details
    )
    latest_details = last_per_key(
        customer_lines, ["customer_no", "dealer_code"], LINE_ORDER
    )
    dms_links = filter_links_by_domain(links, "dms").select(
        "dealer_code", struct("link_id", "dealer_id", "partner").alias("link")
    )
    owners = (
        lookup_join(latest_details, dms_links, ["dealer_code"])
        .groupBy("customer_no")
        .agg(
            (F.min("link.dealer_id") == F.max("link.dealer_id")).alias("one_owner"),
            F.max("link").alias("link"),
            F.max(when(col("link").isNotNull(), col("details"))).alias("details"),
        )
    )
    detail_columns = {
        "dealer_id": col("link.dealer_id"),
        "partner": col("link.partner"),
        **{
            name: col(f"details.{name}")
            for name in ("first_name", "last_name", "email")
        },
        "cell_phone": extract_labelled_digits("details.phones", "Cell:"),
        "home_phone": extract_labelled_digits("details.phones", "Home:"),
    }
    has_single_owner = col("one_owner")
    outcome = (
        when(has_single_owner, "found")
        .when(~has_single_owner, "ambiguous")
        .otherwise("not_found")
    )
    masked_columns = {
        name: when(has_single_owner, value) for name, value in detail_columns.items()
    }
    return owners.select(
        "customer_no", outcome.alias("outcome"), *alias_columns(masked_columns)
    )


def customer_optin_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Insert new customers and backfill pending consent flags from the lookup responses landed so far.

    Reads `ro_lines` and the `customer_prefs` feed. A customer's first parseable response sets
    `optin_updated`, even if it has no results. Upserts into `dms_customers` and returns the table.
    """
    lines = read_table(spark, source, "ro_lines", landed).where(
        is_non_empty("customer_no")
    )
    incoming = join_dms_links(
        lines.select("dealer_code", "customer_no").distinct(),
        read_links(spark, source, target),
    )
    preferences = get_first_preferences(
        read_feed(spark, source, "customer_prefs", LandingRange(end=landed.end))
    )

    warehouse = Warehouse(spark, target)
    with warehouse.run("customer_optin_backfill") as run:
        existing = run.read(CUSTOMERS)
        default_flags = {
            flag: lit(value).cast("boolean") for flag, value in DEFAULT_OPTINS.items()
        }
        new_customers = anti_join(incoming, existing, CUSTOMERS.key).withColumns(
            {**default_flags, "is_new": lit(True)}
        )
        pending = new_customers.unionByName(
            existing.where("NOT optin_updated"), allowMissingColumns=True
        )
        changed = lookup_join(
            pending, preferences, ["dealer_code", "customer_no"]
        ).where("is_new OR file_id IS NOT NULL")
        flags = {flag: coalesce(f"stated.{flag}", flag) for flag in CHANNELS}
        status_columns = {
            "optin_updated": col("file_id").isNotNull(),
            "source_file_id": col("file_id"),
        }
        run.upsert(CUSTOMERS, changed.withColumns(flags | status_columns))
    return warehouse.read(CUSTOMERS).drop("dealer_code")


def customer_optin_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    batch_size: int = 100,
) -> DataFrame:
    """List the customers that still need a consent lookup, batched per dealer.

    The DMS limits how many lookups it serves at once, so the fetcher processes one batch at a
    time. Runs `customer_optin_backfill` first, then overwrites `optin_requests` with the list.
    Sister stores share customers, so their requests are deduplicated.
    """
    warehouse = Warehouse(spark, target)
    customer_optin_backfill(spark, source, warehouse.root, landed)
    with warehouse.run("customer_optin_requests") as run:
        pending = (
            run.read(CUSTOMERS)
            .where("NOT optin_updated")
            .select("dealer_code", "customer_no")
            .distinct()
        )
        requests = materialize(
            assign_batch_numbers(pending, ["dealer_code"], ["customer_no"], batch_size)
        )
        run.publish(OPTIN_REQUESTS, requests, replace=True)
    return requests


def customer_lookup(
    spark: SparkSession,
    source: str,
    customer_no: str | None = None,
    email: str | None = None,
    phone: str | None = None,
) -> DataFrame:
    """Find the dealer that each customer number belongs to, with the customer's latest contact details.

    Dealers number their customers themselves, so a number that several use is 'ambiguous' and
    shows nobody's details; an email, in any case, or a cell or home phone narrows the search. A
    number that only unknown dealers use is 'not_found'. Without arguments, all numbers are resolved.
    """
    lines = read_table(spark, source, "ro_lines")
    if customer_no:
        lines = lines.where(col("customer_no") == customer_no)
    if email:
        lines = lines.where(lower("email") == email.lower())
    if phone:
        lines = lines.where(
            lit(phone).isin(
                *[
                    extract_labelled_digits("phones", label)
                    for label in ("Cell:", "Home:")
                ]
            )
        )
    return resolve_customer_owners(lines, read_links(spark, source))
