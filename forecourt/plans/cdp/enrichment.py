"""Enrich consumer rows by replacing the placeholder vendor with the actual source system."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    upper,
    when,
)

from forecourt.functions.base import recode
from forecourt.functions.text import (
    is_non_empty,
    extract_labelled_digits,
    null_to_empty,
    matches_keyword,
)
from forecourt.operators.joins import flag_matches, semi_join, lookup_join
from forecourt.operators.rules import first_matching_rule
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.links import filter_links_by_domain, with_link
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.layouts import CSV_WITH_HEADER, FolderOutput
from forecourt.storage.run import Run
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

# Placeholder vendor names that the products set on consumers received through this platform.
CRM_PLACEHOLDER = "unified_crm_layer"
DMS_PLACEHOLDER = "unified_dms_layer"
# The matching partner's names for CRM partners, where they differ from ours.
CRM_VENDOR_NAMES = {"ibis": "IBIS", "ibis_mail": "IBIS", "heron": "HERON"}


def enrich_sales_rows(
    df: DataFrame, lead_records: DataFrame, links: DataFrame
) -> DataFrame:
    """Add an `outcome` and replace the placeholder vendor with the dealer's CRM if the lead is in `lead_records`."""
    leads = lead_records.where(is_non_empty("crm_lead_id"))
    joined = flag_matches(
        with_link(df, links, "crm", partner="partner"),
        leads,
        ["dealer_code", "crm_lead_id"],
        "known",
    )
    outcome = first_matching_rule(
        untouched=~matches_keyword("vendor_name", CRM_PLACEHOLDER),
        found=expr("known AND link_id IS NOT NULL"),
    ).otherwise("not_found")
    return _apply_enrichment(
        df,
        joined,
        outcome,
        "crm_lead_id",
        coalesce(recode("partner", CRM_VENDOR_NAMES), "partner"),
    )


def enrich_service_rows(
    df: DataFrame, repair_order_lines: DataFrame, links: DataFrame
) -> DataFrame:
    """Resolve the DMS vendor by customer number, also matching on email and phone when the row has them.

    To keep this an equi-join, each customer is exploded into every join key combination, with '' as
    a wildcard. Dealers are pre-aggregated per key, comparing min and max ID to detect ambiguity.
    """
    needs_lookup = matches_keyword("vendor_name", DMS_PLACEHOLDER) & is_non_empty(
        "dms_consumer_id"
    )
    join_keys = ["dms_consumer_id", "by_email", "by_phone"]
    keyed_rows = df.withColumns(
        {"by_email": null_to_empty(lower("email")), "by_phone": null_to_empty("phone")}
    )

    def explode_with_wildcard(*values: Column) -> Column:
        return explode(
            array_distinct(array(lit(""), *[null_to_empty(value) for value in values]))
        )

    customers = repair_order_lines.select(
        "dealer_code", col("customer_no").alias("dms_consumer_id"), "email", "phones"
    ).distinct()
    customer_keys = (
        semi_join(customers, df.where(needs_lookup), ["dms_consumer_id"])
        .withColumn("by_email", explode_with_wildcard(lower("email")))
        .withColumn(
            "by_phone",
            explode_with_wildcard(
                extract_labelled_digits("phones", "Cell:"),
                extract_labelled_digits("phones", "Home:"),
            ),
        )
    )
    dms_links = filter_links_by_domain(links, "dms").select(
        "dealer_code", "dealer_id", "link_id"
    )
    dealer_matches = (
        lookup_join(customer_keys, dms_links, ["dealer_code"], "inner")
        .groupBy(*join_keys)
        .agg(
            (F.min("dealer_id") == F.max("dealer_id")).alias("one_owner"),
            F.max("link_id").alias("link_id"),
        )
    )
    joined = lookup_join(
        lookup_join(keyed_rows, dealer_matches, join_keys),
        links.select("link_id", "partner"),
        ["link_id"],
    )
    outcome = first_matching_rule(
        untouched=~needs_lookup, found=col("one_owner"), ambiguous=~col("one_owner")
    )
    return _apply_enrichment(
        df, joined, outcome.otherwise("not_found"), "dms_consumer_id", upper("partner")
    )


def sales_consumer_enrichment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Set the source CRM as the vendor of sales consumers with a known lead, and clear it if there is no match.

    The matching partner needs each lead ID's source system, but the sales product only knows that it came
    through this platform. Rows without the placeholder vendor are 'untouched'. Writes
    `enriched_sales_files` in input order and returns each new row's outcome.
    """
    with Warehouse(spark, target).run("sales_consumer_enrichment") as run:
        new_rows = _get_new_rows(
            run, read_table(spark, source, "consumer_rows", landed), "sales"
        )
        enriched = enrich_sales_rows(
            new_rows,
            read_table(spark, source, "lead_records"),
            read_links(spark, source),
        )
        return _publish(run, enriched, "sales", "crm_lead_id")


def service_consumer_enrichment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Set the source DMS as the vendor of service consumers that match exactly one dealer.

    The customer number is looked up in the repair orders of all dealers, filtered by the row's email
    and phone. The vendor and customer number are cleared if the outcome is 'not_found' or 'ambiguous'.
    Writes `enriched_service_files` in input order and returns each new row's outcome.
    """
    with Warehouse(spark, target).run("service_consumer_enrichment") as run:
        new_rows = _get_new_rows(
            run, read_table(spark, source, "consumer_rows", landed), "service"
        )
        enriched = enrich_service_rows(
            new_rows, read_table(spark, source, "ro_lines"), read_links(spark, source)
        )
        return _publish(run, enriched, "service", "dms_consumer_id")


def _get_new_rows(run: Run, df: DataFrame, product: str) -> DataFrame:
    return run.unseen_rows(
        df.where(col("product") == product), ["file_id"], "line_no", whole=False
    ).distinct()


def _apply_enrichment(
    df: DataFrame, joined: DataFrame, outcome: Column, id_col: str, vendor: Column
) -> DataFrame:
    is_untouched = col("outcome") == "untouched"
    is_found = col("outcome") == "found"
    column_exprs = {
        "vendor_name": when(is_untouched, col("vendor_name"))
        .when(is_found, vendor)
        .otherwise(""),
        id_col: when(is_untouched | is_found, col(id_col)).otherwise(""),
    }
    return (
        joined.withColumn("outcome", outcome)
        .withColumns(column_exprs)
        .select(*df.columns, "outcome")
    )


def _publish(run: Run, enriched: DataFrame, product: str, id_col: str) -> DataFrame:
    """Publish the enriched rows and return their outcomes.

    Each dealer's input files are concatenated, since most of them have only a few rows.
    """
    enriched = materialize(enriched)
    output = FolderOutput(
        f"enriched_{product}_files",
        ["dealer_code"],
        "csv",
        CSV_WITH_HEADER,
        order=["file_id", "line_no"],
    )
    run.publish(output, enriched.drop("outcome"))
    return enriched.select("file_id", "line_no", "outcome", "vendor_name", id_col)
