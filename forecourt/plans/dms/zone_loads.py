"""Load the unified zones into the shared tables so that searches cover records from all partners.

Each loader incrementally reads the zone folders that formatters have committed. All merges order records by
arrival, so the result is independent of the order in which folders are loaded and how they are batched.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, posexplode, struct, transform

from forecourt.functions import lists
from forecourt.functions.base import make_struct
from forecourt.functions.text import empty, empty_to_null
from forecourt.functions.times import to_date
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import lookup_join
from forecourt.operators.merge import MergePolicy
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.plans.dms import all_feeds, appointments, op_codes, repair_orders, sales
from forecourt.plans.dms.appointments import (
    APPOINTMENT_KEY,
    APPOINTMENTS,
    SERVICE_CONTRACTS,
)
from forecourt.plans.dms.catalog import (
    APPOINTMENT_ZONE,
    CONSUMER_SCHEMA,
    CONTRACT_SCHEMA,
    REPAIR_ORDER_ZONE,
    VEHICLE_SCHEMA,
    VEHICLE_SALE_ZONE,
)
from forecourt.plans.dms.file_sets import ORDER_SETS
from forecourt.plans.dms.repair_orders import ORDER_KEY, ORDER_POLICY, REPAIR_ORDERS
from forecourt.plans.dms.sales import (
    SALE_COLUMNS,
    SALE_KEY,
    SALE_MERGE_POLICY,
    VEHICLE_SALES,
)
from forecourt.plans.dms.search import read_appointment_op_codes, read_stored_orders
from forecourt.plans.zones import ARRIVAL_ORDER, Zone
from forecourt.sources.landing import ALL_TIME, SOURCE_ORDER
from forecourt.sources.links import join_dms_links
from forecourt.sources.tables import read_links
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.snapshot import Snapshot
from forecourt.storage.warehouse import Warehouse

# One row per version. An appointment's current child rows match on its key, `source` and `message_id`.
_APPOINTMENT_REF_COLUMNS = (
    "link_id bigint, appointment_no string, source string, message_id bigint"
)
APPOINTMENT_CHILD_TABLES = {
    "consumer": Table(
        "appointment_consumers",
        f"consumer_id bigint, {_APPOINTMENT_REF_COLUMNS}, {CONSUMER_SCHEMA}",
    ),
    "vehicle": Table(
        "appointment_vehicles",
        f"vehicle_id bigint, {_APPOINTMENT_REF_COLUMNS}, {VEHICLE_SCHEMA}",
    ),
}
# One row per sale version. The consumer row includes the co-buyer, and the vehicle row includes the trade-in.
_SALE_REF_COLUMNS = "link_id bigint, sale_date date, only_for string, source string, file_id bigint, position int"
SALE_CHILD_TABLES = {
    "consumer": Table(
        "vehicle_sale_consumers",
        f"consumer_id bigint, vin string, {_SALE_REF_COLUMNS}, {CONSUMER_SCHEMA}, {VEHICLE_SALE_ZONE.tables['cobuyer']}",
    ),
    "vehicle": Table(
        "vehicle_sale_vehicles",
        f"vehicle_id bigint, {_SALE_REF_COLUMNS}, {VEHICLE_SCHEMA}, {VEHICLE_SALE_ZONE.tables['trade_in']}",
    ),
}
SALE_CONTRACT_TERMS = Table(
    "service_contracts",
    f"{SALE_COLUMNS}, source string, file_id bigint, position int, place int, {CONTRACT_SCHEMA}, mentions bigint",
    key=(*SALE_KEY, "contract_no"),
)

_AUDIT_COLUMNS = (*ARRIVAL_ORDER, "dealer_code", "path", "reason")


def load_order_zone(
    zone_snapshot: Snapshot, warehouse: Warehouse, links: DataFrame
) -> None:
    """Merge new repair orders and their child records from `zone_snapshot` into `warehouse`."""
    with warehouse.run("repair_order_zone_load") as run:
        if (records := REPAIR_ORDER_ZONE.unloaded(run, zone_snapshot)) is None:
            return
        validated = _deduplicate_within_file(
            validate_rows(records, no_order_number=empty("ro_no")), links, "ro_no"
        )
        validated = validated.withColumnsRenamed(
            {"advisor_name": "advisor", "concerns": "comments"}
        )
        validated = repair_orders.filter_unprocessed_versions(run, run.stage(validated))
        run.quarantine(validated.select(*_AUDIT_COLUMNS, "ro_no"))
        versions = repair_orders.with_version_metadata(filter_accepted(validated))
        op_code_versions = versions.withColumn("first_file_id", col("file_id"))
        run.meanwhile(
            lambda: _link_operations(run, op_codes.ORDER_OP_CODES, op_code_versions)
        )
        repair_orders.apply_versions(
            run, versions, _extend_merge_policy(ORDER_POLICY, REPAIR_ORDERS, versions)
        )


def load_appointment_zone(
    zone_snapshot: Snapshot, warehouse: Warehouse, links: DataFrame
) -> None:
    """Merge new appointments. Operations and contracts accumulate across all versions, including stale ones."""
    with warehouse.run("appointment_zone_load") as run:
        if (records := APPOINTMENT_ZONE.unloaded(run, zone_snapshot)) is None:
            return
        records = validate_rows(records, no_appointment_number=empty("appointment_no"))
        versions = _filter_new_records(
            run,
            _deduplicate_within_file(records, links, "appointment_no"),
            "appointment_no",
        )
        versions = versions.withColumns(
            {"message_id": col("file_id"), "slot_date": F.expr("string(slot_date)")}
        )
        run.meanwhile(
            lambda: _link_operations(run, appointments.APPOINTMENT_OP_CODES, versions)
        )
        appointments.upsert_latest_versions(
            run, APPOINTMENTS, versions, appointments.VERSION_ORDER
        )
        _append_child_tables(run, APPOINTMENT_CHILD_TABLES, versions)
        contract_fields = ["contract_no", "contract_name", "expiration_miles"]
        contracts = _explode_items(versions, "contracts").dropna(
            "all", subset=contract_fields
        )
        run.merge(
            SERVICE_CONTRACTS,
            contracts,
            [*SOURCE_ORDER, "place"],
            MergePolicy(first=appointments.CONTRACT_TERMS),
        )


def load_sale_zone(
    zone_snapshot: Snapshot, warehouse: Warehouse, links: DataFrame
) -> None:
    """Merge new sales. Contracts are keyed by sale and contract number, and keep their first-seen values."""
    with warehouse.run("vehicle_sale_zone_load") as run:
        if (records := VEHICLE_SALE_ZONE.unloaded(run, zone_snapshot)) is None:
            return
        records = records.withColumns(
            {"vin": empty_to_null("vin"), "reason": F.expr("string(NULL)")}
        )
        contract_prices = transform(
            "contracts",
            lambda contract: make_struct(
                name=contract["contract_name"], price=contract["amount"]
            ),
        )
        versions = _filter_new_records(
            run,
            _deduplicate_within_file(records, links, "vin", "sale_date"),
            "vin",
            "sale_date",
        ).withColumns(
            {
                "only_for": sales.sale_fallback_key("position"),
                "record_no": col("position"),
                "contract": lists.first(contract_prices),
                "versions": lit(1),
            }
        )
        run.merge(
            VEHICLE_SALES,
            versions,
            sales.SALE_ORDER,
            _extend_merge_policy(SALE_MERGE_POLICY, VEHICLE_SALES, versions),
        )
        _append_child_tables(run, SALE_CHILD_TABLES, versions)
        term_columns = [
            n
            for n in SALE_CONTRACT_TERMS.schema.names
            if n not in (*SALE_CONTRACT_TERMS.key, "mentions")
        ]
        contracts = _explode_items(versions, "contracts").withColumn("mentions", lit(1))
        run.merge(
            SALE_CONTRACT_TERMS,
            contracts,
            [*ARRIVAL_ORDER, "place"],
            MergePolicy(first=term_columns, total=["mentions"]),
        )


def repair_order_zone_load(
    spark: SparkSession, source: str, target: str | None = None, zone: str | None = None
) -> DataFrame:
    """Load all partners' formatted repair orders with their consumers, vehicles and operations, and return the table.

    `zone` is the warehouse that the formatters wrote to and defaults to `target`. If neither is set, all of `source`
    is formatted first. The first record per order in each file counts as one version, and nulls never overwrite
    existing values. Records without an order number or an active link are quarantined. Populates the tables read
    by `repair_order_search`.
    """

    def read_all_orders(run: Run) -> all_feeds.RecordsBySource:
        file_set_records = all_feeds.read_new_file_sets(
            run, spark, source, ALL_TIME, ORDER_SETS
        )
        return (
            all_feeds.read_new_orders(run, spark, source, ALL_TIME, current_year=None)
            | file_set_records
        )

    warehouse = Warehouse(spark, target)
    zone_snapshot = _resolve_zone_snapshot(
        spark, zone or target, REPAIR_ORDER_ZONE, read_all_orders
    )
    load_order_zone(zone_snapshot, warehouse, read_links(spark, source, target))
    orders, operations = read_stored_orders(warehouse)
    return lookup_join(
        orders,
        op_codes.collect_codes_by_key(operations, ORDER_KEY, "op_code", "op_codes"),
        ORDER_KEY,
    ).selectExpr(
        *ORDER_KEY,
        "repair_order_id",
        "open_date",
        "total_amount",
        "order_cost",
        "nullif(consumer.customer_no, '') AS customer_no",
        "nullif(consumer.last_name, '') AS last_name",
        "nullif(vehicle.vin, '') AS vin",
        "nvl(op_codes, array()) AS op_codes",
        "last_source",
        "last_file_id",
    )


def appointment_zone_load(
    spark: SparkSession, source: str, target: str | None = None, zone: str | None = None
) -> DataFrame:
    """Load all partners' formatted appointments with their child records, and return the table.

    Works like `repair_order_zone_load`, using the rules of `appointment_load` and `service_contract_load`.
    Populates the tables read by `appointment_search`, and stores the consumer and vehicle of each version.
    """
    warehouse = Warehouse(spark, target)
    zone_snapshot = _resolve_zone_snapshot(
        spark,
        zone or target,
        APPOINTMENT_ZONE,
        lambda run: all_feeds.read_new_appointments(run, spark, source, ALL_TIME),
    )
    load_appointment_zone(zone_snapshot, warehouse, read_links(spark, source, target))

    version_key = [*APPOINTMENT_KEY, "source", "message_id"]
    consumers = warehouse.read(APPOINTMENT_CHILD_TABLES["consumer"]).select(
        *version_key, "customer_no", "last_name"
    )
    codes = op_codes.collect_codes_by_key(
        read_appointment_op_codes(warehouse), APPOINTMENT_KEY, "op_code", "op_codes"
    )
    contracts_agg = lists.collect_sorted_set(
        struct("contract_no", "contract_name")
    ).alias("contracts")
    contracts = (
        warehouse.read(SERVICE_CONTRACTS).groupBy(*APPOINTMENT_KEY).agg(contracts_agg)
    )
    stored = lookup_join(
        warehouse.read(APPOINTMENTS).withColumn("slot_date", to_date("slot_date")),
        consumers,
        version_key,
    )
    return lookup_join(
        lookup_join(stored, codes, APPOINTMENT_KEY), contracts, APPOINTMENT_KEY
    ).selectExpr(
        *APPOINTMENT_KEY,
        "source",
        "message_id AS file_id",
        "slot_date",
        "updated_at",
        *[
            f"nullif({name}, '') AS {name}"
            for name in ("customer_no", "last_name", "vin")
        ],
        *[f"nvl({name}, array()) AS {name}" for name in ("op_codes", "contracts")],
    )


def vehicle_sale_zone_load(
    spark: SparkSession, source: str, target: str | None = None, zone: str | None = None
) -> DataFrame:
    """Load all partners' formatted sales with their buyers, vehicles and contracts, and return the table.

    Works like `repair_order_zone_load`. Sales are keyed by link, VIN and date; a record missing its VIN or date
    is treated as a separate sale. Populates the table read by `vehicle_sale_search`.
    """
    stored = _load_sales(spark, source, target, zone).read(VEHICLE_SALES)
    lineage_columns = ["source", "file_id", "record_no"]
    return stored.select(
        "link_id",
        "vin",
        "sale_date",
        *lineage_columns,
        "listed_price",
        "trade_in_value",
        "versions",
    )


def sale_contract_terms_load(
    spark: SparkSession, source: str, target: str | None = None, zone: str | None = None
) -> DataFrame:
    """Load deduplicated service contracts from vehicle sales, with their number, start, price, cost and expiry.

    Contracts are committed atomically with their sales, as in `vehicle_sale_zone_load`. A sale's unnumbered
    contracts are merged into one. Returns `service_contracts`, with the number of later duplicates in `skipped`.
    """
    stored = _load_sales(spark, source, target, zone).read(SALE_CONTRACT_TERMS)
    lineage_columns = "link_id, source, file_id, position, place"
    return stored.selectExpr(
        *lineage_columns.split(","),
        f"* EXCEPT ({lineage_columns}, only_for, mentions)",
        "mentions - 1 AS skipped",
    )


def _load_sales(
    spark: SparkSession, source: str, target: str | None, zone: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, target)
    zone_snapshot = _resolve_zone_snapshot(
        spark,
        zone or target,
        VEHICLE_SALE_ZONE,
        lambda run: all_feeds.read_new_sales(run, spark, source, ALL_TIME),
    )
    load_sale_zone(zone_snapshot, warehouse, read_links(spark, source, target))
    return warehouse


def _resolve_zone_snapshot(
    spark: SparkSession,
    root: str | None,
    zone: Zone,
    format_all: Callable[[Run], all_feeds.RecordsBySource],
) -> Snapshot:
    """Return the warehouse at `root`, or format all source data into a temporary warehouse if `root` is unset."""
    if root:
        return Warehouse.existing(spark, root)
    warehouse = Warehouse(spark)
    with warehouse.run("format") as run:
        # The temporary zone is never filtered by dealer or date, so it needs no partitioning.
        records = zone.flatten(filter_accepted(zone.combine(format_all(run))))
        run.publish(replace(zone.folder, by=()), records)
    return warehouse


def _deduplicate_within_file(
    validated: DataFrame, links: DataFrame, *key: str
) -> DataFrame:
    """Join dealer links and keep the first record per file, link and key. Each rejected record is kept once."""
    linked = validate_rows(
        join_dms_links(validated, links, "left"), unknown_dealer=col("link_id").isNull()
    )
    dedupe_key_exprs = {
        "link_id": "if(reason IS NULL, link_id, NULL)",
        "rejected_line_no": "if(reason IS NULL, NULL, position)",
    }
    keyed = linked.withColumns(
        {name: F.expr(expr) for name, expr in dedupe_key_exprs.items()}
    )
    return first_per_key(
        keyed, ["source", "file_id", *dedupe_key_exprs, *key], ["position"]
    )


def _filter_new_records(run: Run, validated: DataFrame, *key: str) -> DataFrame:
    """Return valid records not already loaded from another folder, and quarantine new invalid records."""
    new_records = run.unseen(
        run.stage(validated), "source", "file_id", "link_id", "rejected_line_no", *key
    )
    run.quarantine(new_records.select(*_AUDIT_COLUMNS, *key))
    return filter_accepted(new_records)


def _extend_merge_policy(
    policy: MergePolicy, table: Table, versions: DataFrame
) -> MergePolicy:
    """Extend `policy` so the remaining columns shared by `table` and `versions` keep their latest non-null value."""
    covered_columns = (
        *table.key,
        *policy.latest,
        *policy.first,
        *policy.first_known,
        *policy.total,
    )
    return replace(
        policy,
        latest_known=[
            n
            for n in table.schema.names
            if n in versions.columns and n not in covered_columns
        ],
    )


def _explode_items(versions: DataFrame, column: str) -> DataFrame:
    """Explode an array of structs into one row per element, with its fields and its 1-based index in `place`."""
    items = versions.select("*", posexplode(column).alias("place", "item"))
    return items.withColumn("place", col("place") + 1).select("*", "item.*")


def _append_child_tables(
    run: Run, tables: Mapping[str, Table], versions: DataFrame
) -> None:
    for name, table in tables.items():
        run.append(table, versions, f"{name}_id")


def _link_operations(run: Run, table: Table, versions: DataFrame) -> None:
    """Insert missing op codes from `versions` into the catalog, and missing associations into `table`."""
    operations = _explode_items(versions, "op_codes").dropna(
        "all", subset=["op_code", "op_desc"]
    )
    operations = operations.withColumn("file", concat_ws("/", "source", "file_id"))
    association_key = [table.key[1], *op_codes.OP_CODES.key]
    deduplicated = first_per_key(
        operations.withColumn("only_for", op_codes.only_for("file")),
        association_key,
        SOURCE_ORDER,
    )
    associations = run.stage(
        deduplicated.select(*association_key, *table.schema.names[len(table.key) :])
    )
    run.insert_missing(table, op_codes.with_op_code_ids(run, associations))
