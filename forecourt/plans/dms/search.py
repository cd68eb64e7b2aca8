"""Queries over the DMS tables: filtered, paginated searches and the appointment conversion report."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from forecourt.functions import lists
from forecourt.functions.base import alias_columns
from forecourt.functions.text import is_non_empty, null_to_empty, strip_leading_zeros
from forecourt.functions.times import to_date
from forecourt.operators.filters import Filters, apply_filters
from forecourt.operators.joins import semi_join, lookup_join
from forecourt.operators.merge import merge_versions
from forecourt.operators.paging import FULL_PAGE, get_page, paginate
from forecourt.plans.dms import appointments, op_codes, repair_orders
from forecourt.plans.dms.appointments import APPOINTMENT_KEY, get_current_appointments
from forecourt.plans.dms.repair_orders import ORDER_KEY, get_current_orders
from forecourt.plans.dms.sales import read_current_sales
from forecourt.sources.landing import FILE_ORDER
from forecourt.sources.links import join_dms_links
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse


def with_link_and_dealer(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add each row's `link` and `dealer` as structs."""
    return lookup_join(df, _select_link_and_dealer(links), ["link_id"], "inner")


def read_stored_orders(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the stored orders, joined to their latest version's `consumer` and `vehicle`, and their operations."""
    orders = warehouse.read(repair_orders.REPAIR_ORDERS).withColumn(
        "number", null_to_empty("ro_no")
    )
    join_keys = {
        "link_id": "link_id",
        "number": null_to_empty("ro_no"),
        "last_source": "source",
        "last_file_id": "file_id",
    }
    for name, table in repair_orders.VERSION_TABLES.items():
        versions = warehouse.read(table)
        orders = lookup_join(
            orders,
            versions.select(*alias_columns(join_keys), _part(name, versions)),
            list(join_keys),
        )
    return orders.drop("number"), op_codes.read_stored_order_codes(warehouse)


def read_appointment_op_codes(warehouse: Warehouse) -> DataFrame:
    catalog = warehouse.read(op_codes.OP_CODES).select(
        "link_id", "op_code_id", "op_code"
    )
    return lookup_join(
        warehouse.read(appointments.APPOINTMENT_OP_CODES),
        catalog,
        ["link_id", "op_code_id"],
        "inner",
    )


def repair_order_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    filters: Filters | None = None,
    page_size: int = FULL_PAGE,
) -> DataFrame:
    """Serve the matching repair orders in pages, each with its dealer, consumer, vehicle and operation codes.

    `filters` can name columns of the order, consumer, link, dealer or vehicle, the last of these
    winning, with `_start` and `_end` for ranges; other names are ignored. Reads the tables of
    `repair_order_zone_load`, or of `repair_order_load` and `repair_order_op_code_load`.
    """
    links = read_links(spark, source, target)
    links = _filter_links(links, filters)
    orders, operations = (
        read_stored_orders(Warehouse.existing(spark, target))
        if target
        else _derive_orders(spark, source, links)
    )
    matches = apply_filters(
        with_link_and_dealer(orders, links),
        filters,
        ["consumer", "link", "dealer", "vehicle"],
    )
    documents = matches.select(
        *ORDER_KEY,
        "open_date",
        "total_amount",
        "dealer",
        struct("consumer.customer_no", "consumer.last_name").alias("consumer"),
        struct("vehicle.vin", "vehicle.make").alias("vehicle"),
    )
    pages = paginate(materialize(documents), [], ORDER_KEY, page_size)
    operations = apply_filters(operations, _key_filters(filters, ORDER_KEY))
    return lookup_join(
        pages,
        op_codes.collect_codes_by_key(operations, ORDER_KEY, "op_code", "op_codes"),
        ORDER_KEY,
    ).select(
        *ORDER_KEY,
        "page",
        "has_next_page",
        "open_date",
        "total_amount",
        "dealer",
        "consumer",
        "vehicle",
        lists.null_to_empty_array("op_codes").alias("op_codes"),
    )


def vehicle_sale_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    filters: Filters | None = None,
    page: int = 1,
    page_size: int = FULL_PAGE,
) -> DataFrame:
    """Return one page of the matching vehicle sales with their dealer and partner.

    Filters work as in `repair_order_search`, and the page size is capped at 1000. Reads the table
    written by `vehicle_sale_load`.
    """
    sales = with_link_and_dealer(
        read_current_sales(spark, source, target), read_links(spark, source, target)
    )
    matches = apply_filters(sales, filters, ["link", "dealer"])
    return get_page(
        matches, ["file_id", "record_no", "link_id"], page, min(page_size, FULL_PAGE)
    ).select(
        "position",
        "link_id",
        "file_id",
        "record_no",
        "vin",
        "sale_date",
        "amount_financed",
        "dealer.dealer_name",
        "link.partner",
        "has_next_page",
    )


def appointment_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    filters: Filters | None = None,
    page_size: int = FULL_PAGE,
) -> DataFrame:
    """Return the matching appointments, paginated, with the operations and contracts from all their versions.

    Filters work as in `repair_order_search`. Reads the tables written by `appointment_load` and
    `service_contract_load`.
    """
    links = read_links(spark, source, target)
    if target:
        warehouse = Warehouse.existing(spark, target)
        operations = read_appointment_op_codes(warehouse)
        contracts = warehouse.read(appointments.SERVICE_CONTRACTS)
    else:
        messages = read_table(spark, source, "appointment_messages")
        operations = appointments.explode_message_items(messages, links, "op_codes")
        contracts = appointments.explode_message_items(messages, links, "contracts")

    current_appointments = get_current_appointments(spark, source, target).withColumn(
        "slot_date", to_date("slot_date")
    )
    matches = apply_filters(
        with_link_and_dealer(current_appointments, links), filters, ["link", "dealer"]
    )
    documents = materialize(
        matches.select(*APPOINTMENT_KEY, "slot_date", "dealer.dealer_name", "vin")
    )
    pages = paginate(documents, [], APPOINTMENT_KEY, page_size)
    for items, code_column, output_column in (
        (operations, "op_code", "op_codes"),
        (contracts, "contract_no", "contract_nos"),
    ):
        items = apply_filters(items, _key_filters(filters, APPOINTMENT_KEY))
        pages = lookup_join(
            pages,
            op_codes.collect_codes_by_key(
                items, APPOINTMENT_KEY, code_column, output_column
            ),
            APPOINTMENT_KEY,
        )
        pages = pages.withColumn(
            output_column, lists.null_to_empty_array(output_column)
        )
    return pages.select(
        *APPOINTMENT_KEY,
        "page",
        "slot_date",
        "dealer_name",
        "vin",
        "op_codes",
        "contract_nos",
    )


def compute_conversions(
    current_appointments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute conversion metrics per link, pre-aggregating both sides by order number to avoid join fan-out."""
    appointment_counts = current_appointments.groupBy(
        "link_id", strip_leading_zeros("converted_ro_no").alias("number")
    ).count()
    order_totals = orders.groupBy(
        "link_id", strip_leading_zeros("ro_no").alias("number")
    ).agg(count("*").alias("matches"), F.sum("total_amount").alias("amount"))
    return (
        lookup_join(appointment_counts, order_totals, ["link_id", "number"])
        .groupBy("link_id")
        .agg(
            F.sum("count").alias("appointments"),
            expr("sum(if(matches IS NULL, 0, count)) AS converted"),
            expr(
                "sum(if(matches IS NULL AND number IS NOT NULL, count, 0)) AS dangling"
            ),
            expr("nvl(sum(matches), 0) AS orders"),
            expr("nvl(sum(amount), 0) AS order_amount"),
        )
    )


def appointment_conversion(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report per link how many appointments converted to repair orders, and the total amount of those orders.

    Order numbers are compared without leading zeros. An appointment referencing an order that was never
    loaded is `dangling`. Each order is counted once, even if multiple appointments reference it.
    """
    return compute_conversions(
        get_current_appointments(spark, source, target),
        get_current_orders(spark, source, target),
    )


def _key_filters(filters: Filters | None, key_columns: Sequence[str]) -> Filters:
    """Return the filters on key columns, which can also be pushed down to child tables."""
    return {
        name: value for name, value in (filters or {}).items() if name in key_columns
    }


def _select_link_and_dealer(links: DataFrame) -> DataFrame:
    return links.select(
        "link_id",
        struct("dealer_code", "partner").alias("link"),
        struct("dealer_id", "dealer_name").alias("dealer"),
    )


def _filter_links(links: DataFrame, filters: Filters | None) -> DataFrame:
    """Prefilter links by the link and dealer filters, keeping all rows of a duplicated `link_id` if any matches."""
    return semi_join(
        links,
        apply_filters(_select_link_and_dealer(links), filters, ["link", "dealer"]),
        ["link_id"],
    )


def _derive_orders(
    spark: SparkSession, source: str, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, source, "ro_lines")
    entities = list(repair_orders.VERSION_TABLES)
    versions = repair_orders.build_order_versions(lines, links)
    versions = versions.select("*", *[_part(entity, versions) for entity in entities])
    policy = replace(
        repair_orders.ORDER_POLICY,
        latest=[*repair_orders.ORDER_POLICY.latest, *entities],
    )
    return merge_versions(versions, ORDER_KEY, FILE_ORDER, policy), join_dms_links(
        lines.where(is_non_empty("ro_no")), links
    )


def _part(entity: str, versions: DataFrame) -> Column:
    """Build a struct from an order version's consumer or vehicle columns."""
    entity_columns = set(repair_orders.VERSION_TABLES[entity].schema.names) - {
        *repair_orders.VERSION_KEY,
        "position",
    }
    return struct(
        *[column for column in versions.columns if column in entity_columns]
    ).alias(entity)
