"""Load consumer identities from the sales and service products and track their change history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    size,
    struct,
    when,
)

from forecourt.functions.base import alias_columns
from forecourt.functions.text import empty, is_non_empty, empty_to_null, matches_keyword
from forecourt.functions.times import format_iso_timestamp
from forecourt.operators.audit import diff_columns
from forecourt.operators.batching import (
    render_batch_files,
    get_batch_ranges,
    assign_batch_numbers,
)
from forecourt.operators.joins import flag_matches
from forecourt.operators.mapping import with_computed
from forecourt.operators.merge import MergePolicy, merge_versions
from forecourt.operators.ordered import running_last_non_null, aggregate_preceding_rows
from forecourt.operators.rules import all_matching_rules
from forecourt.sources.landing import ALL_TIME, LINE_ORDER, LandingRange
from forecourt.sources.links import filter_links_by_domain
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.layouts import Table, WholeFileOutput
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

CONSUMER_KEY = ("dealer_code", "product", "customer_id")
PRODUCTS = ("sales", "service")
# Columns tracked in the change history, in the order their changes are listed.
TRACKED_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "email_optin",
    "sms_optin",
    "address_1",
    "city",
    "zip",
    "crm_lead_id",
    "dms_consumer_id",
    "vendor_name",
)
FLAG_COLUMNS = ("email_optin", "sms_optin")
TEXT_COLUMNS = tuple(name for name in TRACKED_COLUMNS if name not in FLAG_COLUMNS)

_STATE_SCHEMA = """
    dealer_code string, product string, customer_id string, first_name string, last_name string, phone string,
    email string, address_1 string, city string, zip string, crm_lead_id string, dms_consumer_id string,
    vendor_name string, email_optin boolean, sms_optin boolean"""
CONSUMERS = Table(
    "cdp_consumers",
    f"{_STATE_SCHEMA}, created_at timestamp, updated_at timestamp, versions bigint",
    key=CONSUMER_KEY,
)
# A consumer's state after its initial insert (where the change arrays are null) and after each change.
CONSUMER_HISTORY = Table(
    "cdp_consumer_history",
    f"""file_id bigint, line_no int, landed_at timestamp, record_date string, {_STATE_SCHEMA},
    changed_columns array<string>, old_values array<string>, new_values array<string>""",
)
BATCHES = WholeFileOutput("consumer_batches", by=["product"])

_MERGE_POLICY = MergePolicy(
    latest=[*TEXT_COLUMNS, "updated_at"],
    latest_known=FLAG_COLUMNS,
    first=["created_at"],
    total=["versions"],
)


def ext_consumer_id() -> Column:
    """Build the external ID that partners use to identify a dealer's consumer."""
    return concat("product", lit(":"), "customer_id").alias("ext_consumer_id")


def validate_consumer_rows(df: DataFrame, links: DataFrame) -> DataFrame:
    """Deduplicate rows and add a `reasons` array listing each row's validation failures."""
    flagged = flag_matches(
        df,
        filter_links_by_domain(links, "cdp"),
        ["dealer_code", "account_id"],
        "_linked",
    )
    reasons = all_matching_rules(
        unknown_product=~col("product").isin(*PRODUCTS),
        no_customer_id=empty("customer_id"),
        no_contact=empty("phone") & empty("email"),
        unknown_dealer=~col("_linked"),
    )
    return flagged.withColumn("reasons", reasons).drop("_linked").distinct()


def build_consumer_versions(validated: DataFrame) -> DataFrame:
    """Convert valid rows to typed consumer versions. An empty flag becomes null, meaning unspecified."""
    column_exprs = {name: empty_to_null(name) for name in TEXT_COLUMNS}
    column_exprs |= {
        name: when(is_non_empty(name), matches_keyword(name, "true"))
        for name in FLAG_COLUMNS
    }
    column_exprs |= {
        "created_at": "landed_at",
        "updated_at": "landed_at",
        "versions": lit(1),
    }
    return validated.where(size("reasons") == 0).select(
        *CONSUMER_KEY, *LINE_ORDER, "record_date", *alias_columns(column_exprs)
    )


def build_consumer_history(
    versions: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Build history rows for `versions`, using the stored consumers in `existing`, if any, as the baseline."""
    if existing is not None:
        # Existing rows have a null `landed_at`, so they sort first.
        versions = versions.unionByName(existing, allowMissingColumns=True)
    previous_values = {
        "old": running_last_non_null(struct(*TEXT_COLUMNS)),
        **{f"old_{flag}": running_last_non_null(flag) for flag in FLAG_COLUMNS},
    }
    with_previous = aggregate_preceding_rows(
        versions, CONSUMER_KEY, LINE_ORDER, **previous_values
    ).where("landed_at IS NOT NULL")
    states = with_previous.withColumns(
        {flag: coalesce(flag, f"old_{flag}") for flag in FLAG_COLUMNS}
    )
    changes = diff_columns(
        {
            name: (f"old_{name}" if name in FLAG_COLUMNS else f"old.{name}", name)
            for name in TRACKED_COLUMNS
        }
    )
    return CONSUMER_HISTORY.conform(
        with_computed(states, changes=when(col("old").isNotNull(), changes))
        .where("old IS NULL OR size(changes) > 0")
        .selectExpr(
            "*",
            "changes.name AS changed_columns",
            "changes.old AS old_values",
            "changes.new AS new_values",
        )
    )


def load_consumers(df: DataFrame, links: DataFrame, target: str | None) -> Warehouse:
    """Upsert consumers and append their history in a single commit, so the two tables stay consistent."""
    warehouse = Warehouse(df.sparkSession, target)
    with warehouse.run("consumer_load") as run:
        validated = run.stage(
            validate_consumer_rows(run.unseen_rows(df, ["file_id"], "line_no"), links)
        )
        versions = build_consumer_versions(validated)
        run.merge(CONSUMERS, versions, LINE_ORDER, _MERGE_POLICY)
        run.quarantine(validated.withColumn("reason", get("reasons", 0)))
        missing_contact = validated.where(array_contains("reasons", "no_contact"))
        run.report("rows_without_contact", missing_contact.groupBy("file_id").count())
        run.append(
            CONSUMER_HISTORY,
            build_consumer_history(versions, run.touched(CONSUMERS, versions)),
        )
    return warehouse


def get_current_consumers(
    spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    """Read consumers from `target`, or derive them from all of `source` if no target is given."""
    if target:
        return Warehouse.existing(spark, target).read(CONSUMERS)
    return merge_versions(
        _read_all_versions(spark, source), CONSUMER_KEY, LINE_ORDER, _MERGE_POLICY
    )


def get_current_history(
    spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    """Read consumer history from `target`, or derive it from all of `source` if no target is given."""
    if target:
        return Warehouse.existing(spark, target).read(CONSUMER_HISTORY)
    return materialize(build_consumer_history(_read_all_versions(spark, source), None))


def consumer_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Upsert consumers from new files. A row overwrites all text columns, but only the consent flags it specifies.

    A row requires a known product, a customer ID, a phone or email, and an account matching one of its
    dealer's links. Maintains `cdp_consumers` and `cdp_consumer_history`, reports the number of rows
    without contact data per file, and returns the consumers.
    """
    df = read_table(spark, source, "consumer_rows", landed, folder)
    consumers = load_consumers(df, read_links(spark, source), target).read(CONSUMERS)
    return consumers.withColumn(
        "updated_at", expr("if(versions > 1, updated_at, NULL)")
    ).drop("versions")


def consumer_audit_log(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Load new consumer files, and return the columns, old values and new values of every change to date.

    Initial inserts and no-op updates produce no audit entry. Entries are written to
    `cdp_consumer_history` by the same run that updates the consumers.
    """
    df = read_table(spark, source, "consumer_rows", landed)
    history = load_consumers(df, read_links(spark, source), target).read(
        CONSUMER_HISTORY
    )
    return history.where("changed_columns IS NOT NULL").selectExpr(
        "file_id",
        "line_no",
        *CONSUMER_KEY,
        "landed_at AS changed_at",
        "changed_columns",
        "old_values",
        "new_values",
    )


def consumer_file_batching(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    batch_size: int = 1000,
) -> DataFrame:
    """Split new consumer files into CSV files of at most `batch_size` rows, and list the batches.

    Rows are not validated, and only duplicate deliveries are dropped. Each batch is written with a
    header to `consumer_batches`, partitioned by product.
    """
    with Warehouse(spark, target).run("consumer_file_batching") as run:
        new_rows = run.unseen_rows(
            read_table(spark, source, "consumer_rows", landed), ["file_id"], "line_no"
        )
        batched = materialize(
            assign_batch_numbers(
                new_rows.distinct(), ["file_id"], ["line_no"], batch_size
            )
        )
        formatted = batched.withColumn("landed_at", format_iso_timestamp("landed_at"))
        run.publish(BATCHES, render_batch_files(formatted, batched.columns, BATCHES.by))
    return get_batch_ranges(batched)


def _read_all_versions(spark: SparkSession, source: str) -> DataFrame:
    return build_consumer_versions(
        validate_consumer_rows(
            read_table(spark, source, "consumer_rows"), read_links(spark, source)
        )
    )
