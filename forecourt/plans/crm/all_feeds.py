"""Load all partner lead files into a single lead table via the unified zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from forecourt.functions import lists
from forecourt.functions.times import parse_iso_instant
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.rules import validate_rows
from forecourt.plans.crm import lead_formats, webhook_formats
from forecourt.plans.crm.catalog import LEAD_ZONE
from forecourt.plans.crm.marketplace import format_enquiries
from forecourt.plans.zones import ARRIVAL_ORDER, format_feeds
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.links import with_link, time_zone_or_utc
from forecourt.sources.tables import read_feeds, read_links
from forecourt.storage.layouts import Table
from forecourt.storage.warehouse import Warehouse

PARTNER_LEADS = Table(
    "all_partner_leads",
    """link_id bigint, crm_lead_id string, only_for string, source string, file_id bigint, position int,
    lead_ts timestamp, email string, phone string, vin string""",
    # Leads without an id can't be deduplicated, so `only_for` keys them by their source record.
    key=("link_id", "crm_lead_id", "only_for"),
)


def deduplicate_leads(unified: DataFrame, links: DataFrame) -> DataFrame:
    """Return the first record per lead for linked dealers, coalescing source-specific timestamp and VIN columns."""
    fallback_ts = when(col("time_guessed"), col("landed_at")).otherwise(
        parse_iso_instant("lead_time", "zone")
    )
    derived_columns = {
        "lead_ts": coalesce("lead_ts", fallback_ts),
        "vin": coalesce("vin", lists.first("vins")),
        "only_for": expr(
            "if(crm_lead_id IS NULL, concat_ws('/', source, file_id, position), NULL)"
        ),
    }
    leads = with_link(
        unified, links, "crm", "inner", zone=time_zone_or_utc()
    ).withColumns(derived_columns)
    return first_per_key(leads, PARTNER_LEADS.key, ARRIVAL_ORDER)


def lead_all_feeds_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Format all partner lead files and insert new leads, deduplicating across overlapping polls.

    Records pass through `unified_leads`. Leads are keyed by dealer link and CRM id, and timestamps
    without an offset use the dealer's time zone. Maintains and returns `all_partner_leads`.
    """
    warehouse = Warehouse(spark, target)
    links = read_links(spark, source)
    formatters = {
        "lead_json": lead_formats.format_polled_leads,
        "lead_xml": lambda files: lead_formats.format_pushed_leads(files, links),
        "lead_api": lambda files: lead_formats.format_versioned_leads(files, links),
        "lead_bundle": lead_formats.format_bundled_leads,
        "lead_flat": webhook_formats.format_flat_leads,
        "lead_detail": webhook_formats.format_detailed_leads,
        "market_lead": format_enquiries,
    }
    with warehouse.run("lead_all_feeds_load") as run:
        if formatted := format_feeds(
            run, read_feeds(spark, source, formatters, landed), formatters
        ):
            linked = with_link(LEAD_ZONE.combine(formatted), links, "crm")
            validated = validate_rows(
                linked, unknown_dealer=col("link_id").isNull()
            ).drop("link_id")
            unified = LEAD_ZONE.read(
                spark, LEAD_ZONE.publish(run, run.stage(validated)).result()
            )
            run.insert_missing(PARTNER_LEADS, deduplicate_leads(unified, links))
    return warehouse.read(PARTNER_LEADS).drop("only_for")
