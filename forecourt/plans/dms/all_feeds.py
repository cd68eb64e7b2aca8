"""Load raw records from all partner feeds, via the unified zone, into one summary table per record type.

These tables track which partners reported a record, and how often. :mod:`forecourt.plans.dms.zone_loads` loads the
full records from the same zones into the tables that back the searches.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from forecourt.functions.text import empty, empty_to_null
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import flag_matches
from forecourt.operators.merge import MergePolicy
from forecourt.operators.rules import validate_rows
from forecourt.plans.dms import (
    appointments,
    bundles,
    history_exports,
    json_feeds,
    xml_feeds,
)
from forecourt.plans.dms.appointments import APPOINTMENT_KEY
from forecourt.plans.dms.catalog import (
    APPOINTMENT_ZONE,
    REPAIR_ORDER_ZONE,
    VEHICLE_SALE_ZONE,
)
from forecourt.plans.dms.deals import format_deals
from forecourt.plans.dms.file_sets import APPOINTMENT_SETS, SALE_SETS, FileSet
from forecourt.plans.dms.order_lines import format_order_lines
from forecourt.plans.dms.sale_imports import format_imported_sales
from forecourt.plans.dms.sales import SALE_KEY, sale_fallback_key
from forecourt.plans.zones import ARRIVAL_ORDER, Zone, format_feeds
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.links import get_active_links, join_dms_links
from forecourt.sources.tables import read_feed, read_feeds, read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.warehouse import Warehouse

RecordsBySource = dict[str, DataFrame]

ORDER_FEEDS = {
    "ro_xml": xml_feeds.format_xml_orders,
    "ro_json": json_feeds.format_json_orders,
    "ro_bundle": bundles.format_order_bundles,
    "ro_history": history_exports.format_order_history,
}
SALE_FEEDS = {
    "sale_xml": xml_feeds.format_xml_sales,
    "sale_bundle": bundles.format_sale_bundles,
    "sale_history": history_exports.format_sale_history,
    "sale_import": partial(format_imported_sales, with_buyers=False),
    "sale_import_full": format_imported_sales,
}
APPOINTMENT_FEEDS = {
    "appointment_xml": xml_feeds.format_xml_appointments,
    "appointment_json": json_feeds.format_json_appointments,
    "appointment_bundle": bundles.format_appointment_bundles,
    "appointment_history": history_exports.format_appointment_history,
}

# Lineage of each row's latest version.
_LINEAGE_COLUMNS = ["last_source", "last_file_id", "last_path", "last_position"]
_LINEAGE_SCHEMA = "last_file_id bigint, last_path string, last_position int"
PARTNER_ORDERS = Table(
    "all_partner_repair_orders",
    f"""link_id bigint, ro_no string, open_date date, total_amount double, sources array<string>, last_source string,
    versions bigint, {_LINEAGE_SCHEMA}""",
    key=("link_id", "ro_no"),
)
PARTNER_SALES = Table(
    "all_partner_vehicle_sales",
    f"""link_id bigint, vin string, sale_date date, only_for string, customer_no string, listed_price double,
    vehicle_cost double, trade_in_value double, has_service_contract boolean, sources array<string>,
    last_source string, versions bigint, {_LINEAGE_SCHEMA}""",
    key=SALE_KEY,
)
PARTNER_APPOINTMENTS = Table(
    "all_partner_appointments",
    f"""link_id bigint, appointment_no string, slot_date date, slot_time string, vin string, updated_at timestamp,
    created_at timestamp, last_source string, {_LINEAGE_SCHEMA}""",
    key=APPOINTMENT_KEY,
)
PARTNER_APPOINTMENT_COUNTS = Table(
    "all_partner_appointment_counts", appointments.COUNT_SCHEMA
)


def read_new_orders(
    run: Run,
    spark: SparkSession,
    source: str,
    landed: LandingRange,
    current_year: int | None,
) -> RecordsBySource:
    """Read the job's unprocessed repair orders from the line-based and single-file feeds, keyed by source."""
    lines = run.unseen_rows(
        read_table(spark, source, "ro_lines", landed), ["file_id"], "line_no"
    )
    formatted = format_feeds(
        run, read_feeds(spark, source, ORDER_FEEDS, landed), ORDER_FEEDS
    )
    return formatted | {"ro_lines": format_order_lines(lines, current_year)}


def read_new_sales(
    run: Run, spark: SparkSession, source: str, landed: LandingRange
) -> RecordsBySource:
    """Read the job's unprocessed sales from all partners, keyed by source."""
    deals = run.unseen_rows(
        read_table(spark, source, "deal_records", landed), ["file_id"], "record_no"
    )
    formatted = format_feeds(
        run, read_feeds(spark, source, SALE_FEEDS, landed), SALE_FEEDS
    )
    return (
        formatted
        | read_new_file_sets(run, spark, source, landed, SALE_SETS)
        | {"deal_records": format_deals(deals)}
    )


def read_new_appointments(
    run: Run, spark: SparkSession, source: str, landed: LandingRange
) -> RecordsBySource:
    """Read the job's unprocessed appointments from all partners, keyed by source."""
    messages = run.unseen(
        read_table(spark, source, "appointment_messages", landed), "message_id"
    )
    formatted = format_feeds(
        run, read_feeds(spark, source, APPOINTMENT_FEEDS, landed), APPOINTMENT_FEEDS
    )
    formatted["appointment_messages"] = appointments.format_appointment_messages(
        messages
    )
    return formatted | read_new_file_sets(run, spark, source, landed, APPOINTMENT_SETS)


def read_new_file_sets(
    run: Run, spark: SparkSession, source: str, landed: LandingRange, file_set: FileSet
) -> RecordsBySource:
    """Read unprocessed records from a three-file feed, keyed by source; return an empty dict if no files landed."""
    files = read_feed(spark, source, file_set.feed)
    return (
        {}
        if landed.select(files).isEmpty()
        else {file_set.feed: file_set.format(run, files, landed)}
    )


def repair_order_all_feeds_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
    current_year: int | None = None,
) -> DataFrame:
    """Format repair orders from five partners, write them to the unified zone and merge them into one table.

    Records are applied in landing-time order, and nulls never overwrite existing values. Maintains and
    returns `all_partner_repair_orders`, which also records each order's sources and the file of its
    latest version.
    """
    warehouse = Warehouse(spark, target)
    links = read_links(spark, source, target)
    with warehouse.run("repair_order_all_feeds_load") as run:
        formatted = read_new_orders(run, spark, source, landed, current_year)
        orders = _stage_in_zone(
            run, REPAIR_ORDER_ZONE, formatted, links, no_order_number=empty("ro_no")
        )
        versions = _deduplicate_within_file(orders, links, "ro_no")
        run.merge(
            PARTNER_ORDERS,
            versions,
            ARRIVAL_ORDER,
            _build_coalesce_policy("open_date", "total_amount"),
        )
    return warehouse.read(PARTNER_ORDERS).drop(*_LINEAGE_COLUMNS[1:])


def vehicle_sale_all_feeds_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Merge sales from all partners into one table by link, VIN and date, keeping the latest non-null values.

    Records are staged in `unified_vehicle_sales`. A record without a VIN or date is treated as a separate
    sale. Maintains and returns `all_partner_vehicle_sales`.
    """
    warehouse = Warehouse(spark, target)
    links = read_links(spark, source, target)
    with warehouse.run("vehicle_sale_all_feeds_load") as run:
        sales = _stage_in_zone(
            run, VEHICLE_SALE_ZONE, read_new_sales(run, spark, source, landed), links
        )
        versions = _deduplicate_within_file(
            sales.withColumn("vin", empty_to_null("vin")), links, "vin", "sale_date"
        )
        versions = versions.withColumn("only_for", sale_fallback_key("position"))
        policy = _build_coalesce_policy(
            "customer_no",
            "listed_price",
            "vehicle_cost",
            "trade_in_value",
            "has_service_contract",
        )
        run.merge(PARTNER_SALES, versions, ARRIVAL_ORDER, policy)
    return warehouse.read(PARTNER_SALES).drop("only_for", *_LINEAGE_COLUMNS[1:])


def appointment_all_feeds_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Upsert appointments from all partners into one table, keeping the version with the latest `updated_at`.

    Records are staged in `unified_appointments`. Maintains `all_partner_appointments` and returns it with
    counts of received and ignored versions.
    """
    warehouse = Warehouse(spark, target)
    links = read_links(spark, source, target)
    with warehouse.run("appointment_all_feeds_load") as run:
        formatted = read_new_appointments(run, spark, source, landed)
        unified = _stage_in_zone(
            run,
            APPOINTMENT_ZONE,
            formatted,
            links,
            no_appointment_number=empty("appointment_no"),
        )
        state_columns = [
            "slot_date",
            "slot_time",
            "vin",
            "updated_at",
            *_LINEAGE_COLUMNS,
        ]
        versions = join_dms_links(unified, links).select(
            *APPOINTMENT_KEY, *ARRIVAL_ORDER, "created_at", *state_columns
        )
        versions, existing = run.stage(versions), run.read(PARTNER_APPOINTMENTS)
        appointments.upsert_latest_versions(
            run, PARTNER_APPOINTMENTS, versions, ARRIVAL_ORDER
        )
        run.append(
            PARTNER_APPOINTMENT_COUNTS,
            appointments.count_versions(existing, versions, ARRIVAL_ORDER),
        )
    appointments_with_counts = appointments.with_counts(
        warehouse.read(PARTNER_APPOINTMENTS), warehouse.read(PARTNER_APPOINTMENT_COUNTS)
    )
    return appointments_with_counts.select(
        *APPOINTMENT_KEY,
        "slot_date",
        "slot_time",
        "vin",
        "updated_at",
        "created_at",
        "messages",
        "ignored",
        "last_source",
    )


def _stage_in_zone(
    run: Run,
    zone: Zone,
    formatted: RecordsBySource,
    links: DataFrame,
    **rejection_rules: Column,
) -> DataFrame:
    """Write the valid records from all sources to the zone, then read them back with lineage columns."""
    flagged = flag_matches(
        zone.combine(formatted),
        get_active_links(links, "dms"),
        ["dealer_code"],
        "_linked",
    )
    validated = validate_rows(
        flagged, **rejection_rules, unknown_dealer=~col("_linked")
    ).drop("_linked")
    published = zone.read(
        links.sparkSession, zone.publish(run, run.stage(validated)).result()
    )
    return published.withColumns(
        {name: col(name.removeprefix("last_")) for name in _LINEAGE_COLUMNS}
    )


def _deduplicate_within_file(
    unified: DataFrame, links: DataFrame, *key_columns: str
) -> DataFrame:
    deduplicated = first_per_key(
        unified, ["file_id", "source", "dealer_code", *key_columns], ["position"]
    )
    return join_dms_links(
        deduplicated.withColumns({"sources": array("source"), "versions": lit(1)}),
        links,
    )


def _build_coalesce_policy(*columns: str) -> MergePolicy:
    return MergePolicy(
        latest=_LINEAGE_COLUMNS,
        latest_known=columns,
        total=["versions"],
        united=["sources"],
    )
