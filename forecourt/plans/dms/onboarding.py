"""Create the partners, dealers and links that imported records reference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, lower

from forecourt.functions.text import is_non_empty
from forecourt.operators.ids import generate_id
from forecourt.operators.joins import flag_matches, anti_join, lookup_join
from forecourt.operators.rules import filter_accepted
from forecourt.plans.dms.sale_imports import filter_sales_files
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.links import is_active, filter_links_by_domain
from forecourt.sources.tables import DMS_LINKS, read_feed, read_links
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

PARTNERS = Table("dms_partners", "partner string", key=["partner"])
DEALERS = Table(
    "dms_dealers", "dealer_id bigint, dealer_name string", key=["dealer_id"]
)

SENDER_KEY = ["partner", "dealer_code"]


def normalize_dms_links(links: DataFrame) -> DataFrame:
    """Return the DMS links conformed to the `DMS_LINKS` schema, with lowercase partner names."""
    column_exprs = {"partner": lower("partner"), "is_active": is_active()}
    return DMS_LINKS.conform(
        filter_links_by_domain(links, "dms").withColumns(column_exprs)
    )


def get_known_links(run: Run, links: DataFrame) -> DataFrame:
    """Return the input DMS links plus any other links stored by previous runs."""
    input_links = normalize_dms_links(links)
    return input_links.unionByName(
        anti_join(run.read(DMS_LINKS), input_links, DMS_LINKS.key)
    )


def create_links(run: Run, senders: DataFrame, links: DataFrame) -> DataFrame:
    """Create a link for each `SENDER_KEY` without an active one, and return those senders with their `link_id`.

    Dealers and partners are created only if they don't already exist. The stored tables are seeded from
    the input links, preserving their IDs.
    """
    input_links = normalize_dms_links(links)
    known_links = get_known_links(run, links)
    used_ids = links.select("link_id", "dealer_id").union(
        known_links.select("link_id", "dealer_id")
    )
    max_link_id, max_dealer_id = used_ids.agg(
        F.max("link_id"), F.max("dealer_id")
    ).first()
    dealer_ids = known_links.groupBy("dealer_code").agg(
        F.min("dealer_id").alias("existing_dealer_id")
    )
    unlinked = lookup_join(
        anti_join(senders, known_links.where("is_active"), SENDER_KEY),
        dealer_ids,
        ["dealer_code"],
    )
    unlinked = flag_matches(
        unlinked, known_links, ["partner"], "old_partner"
    ).selectExpr(
        "* EXCEPT (old_partner)",
        "existing_dealer_id IS NULL AS new_dealer",
        "NOT old_partner AS new_partner",
    )
    onboarded_senders = materialize(
        unlinked.withColumn("link_id", generate_id(max_link_id or 0))
    )
    new_dealer_codes = (
        onboarded_senders.where("new_dealer").select("dealer_code").distinct()
    )
    new_dealers = run.stage(
        new_dealer_codes.withColumn("dealer_id", generate_id(max_dealer_id or 0))
    )

    existing_dealers = known_links.groupBy("dealer_id").agg(
        F.min("dealer_name").alias("dealer_name")
    )
    all_dealers = existing_dealers.union(new_dealers.select("dealer_id", "dealer_code"))
    new_links = lookup_join(
        onboarded_senders, new_dealers, ["dealer_code"]
    ).withColumns(
        {
            "dealer_id": coalesce("existing_dealer_id", "dealer_id"),
            "is_active": lit(True),
        }
    )
    all_links = input_links.unionByName(
        DMS_LINKS.conform(lookup_join(new_links, all_dealers, ["dealer_id"]))
    )
    run.insert_missing(DMS_LINKS, all_links)
    run.insert_missing(PARTNERS, all_links.select("partner").distinct())
    run.insert_missing(DEALERS, all_dealers)
    return onboarded_senders


def dealer_onboarding(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Ensure each sender of imported sales has an active link, creating its partner and dealer if needed.

    Writes to `dms_links`, `dms_dealers` and `dms_partners`, which makes the new links available to later
    loads and searches in the same warehouse. Returns the new links.
    """
    senders = (
        filter_accepted(
            filter_sales_files(read_feed(spark, source, "sale_import", landed))
        )
        .where(is_non_empty("source"))
        .groupBy(lower("source").alias("partner"), "dealer_code")
        .agg(F.min("file_id").alias("first_file_id"), count("*").alias("files"))
    )
    with Warehouse(spark, target).run("dealer_onboarding") as run:
        new_links = create_links(run, senders, read_links(spark, source))
    return new_links.select(
        *SENDER_KEY,
        "link_id",
        "first_file_id",
        "files",
        "existing_dealer_id",
        "new_dealer",
        "new_partner"
    )
