"""Recording bookings, and keeping them in step with what the vendor holds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, struct, unix_micros, when

from forecourt.functions import lists
from forecourt.functions.text import empty, is_non_empty, empty_to_null, matches_keyword
from forecourt.functions.times import (
    parse_iso_instant,
    format_iso_timestamp,
    valid_zone,
)
from forecourt.operators.dedupe import last_per_key
from forecourt.operators.filters import Filters, apply_filters
from forecourt.operators.joins import flag_matches, semi_join, anti_join, lookup_join
from forecourt.operators.ordered import (
    descending_key,
    running_max,
    aggregate_preceding_rows,
    total,
)
from forecourt.operators.paging import paginate
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.sources.documents import parse_json_documents, explode_records
from forecourt.sources.landing import (
    ALL_TIME,
    FILE_ORDER,
    LandingRange,
    to_aware_datetime,
)
from forecourt.sources.links import get_active_links, with_link
from forecourt.sources.tables import read_feed, read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

BOOKINGS = Table(
    "bookings",
    """request_id bigint, landed_at timestamp, link_id bigint, dealer_code string, zone string,
    appointment_ref string, vin string, service_type string, op_code string, slot_at timestamp,
    duration_minutes int, reschedules bigint, status string""",
    key=["request_id"],
)
BOOKING_CONSUMERS = Table(
    "booking_consumers",
    "request_id bigint, first_name string, last_name string, email string, phone string",
)
BOOKING_VEHICLES = Table(
    "booking_vehicles",
    "request_id bigint, vin string, model_year string, make string, model string",
)

# Callers spell these as they please, so a search compares them in any case.
CASE_INSENSITIVE_FILTERS = ("first_name", "last_name", "email")

_APPOINTMENT_KEY = ["link_id", "appointment_ref"]
_VENDOR_KEY = ["dealer_code", "appointment_ref"]
_VENDOR_FILE_SCHEMA = """struct<appointments:array<struct<
    appointment_id:string, vin:string, timeslot:string, services:array<struct<op_code:string>>>>>"""


def validate_requests(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Requests with their slot as an instant and their vendor code; a bad new booking has a `reason`."""
    dealers = get_active_links(links, "booking").select(
        "link_id", "dealer_code", "op_codes", valid_zone("time_zone").alias("zone")
    )
    mapping = lists.first(
        "op_codes", lambda entry: entry["service_type"] == col("service_type")
    )
    faults = {
        "no_vehicle": empty("vin")
        & (empty("model_year") | empty("make") | empty("model")),
        "no_contact": empty("email") & empty("phone"),
        "no_dealer": col("dealer_code").isNull(),
        "bad_time_zone": col("zone").isNull(),
        "no_op_code": mapping.isNull(),
        "bad_timeslot": col("slot_at").isNull(),
    }
    typed = lookup_join(requests, dealers, ["link_id"]).withColumns(
        {
            "slot_at": parse_iso_instant("timeslot", "zone"),
            "op_code": mapping["op_code"],
        }
    )
    return (
        validate_rows(typed, **faults)
        .withColumn("reason", expr("if(kind = 'create', reason, NULL)"))
        .drop("op_codes")
    )


def rescheduled(bookings: DataFrame, moves: DataFrame) -> DataFrame:
    """Each booking after the moves of its appointment that arrived later.

    A booking can be sent twice, so bookings and moves share a time line, read backwards, and are not paired.
    """
    moved = moves.selectExpr(
        *_APPOINTMENT_KEY,
        "landed_at",
        "request_id",
        "struct(landed_at, request_id, slot_at) AS move",
    )
    line = aggregate_preceding_rows(
        bookings.unionByName(moved, allowMissingColumns=True),
        _APPOINTMENT_KEY,
        [descending_key(unix_micros("landed_at")), descending_key("request_id")],
        last_move=running_max("move"),
        moves=total(col("move").isNotNull().cast("int")),
    )
    return line.where("move IS NULL").withColumns(
        {
            "slot_at": coalesce("last_move.slot_at", "slot_at"),
            "reschedules": expr("reschedules + nvl(moves, 0)"),
        }
    )


def vendor_appointments(files: DataFrame, links: DataFrame) -> DataFrame:
    """The vendor's latest word on each appointment, with its first service mapped back to ours."""
    entries = filter_accepted(
        explode_records(
            parse_json_documents(files, _VENDOR_FILE_SCHEMA), "document.appointments"
        )
    ).select(
        "dealer_code",
        "landed_at",
        "file_id",
        "position",
        "record.vin",
        "record.timeslot",
        empty_to_null("record.appointment_id").alias("appointment_ref"),
        lists.first("record.services")["op_code"].alias("op_code"),
    )
    latest = last_per_key(
        entries.dropna(subset="appointment_ref"), _VENDOR_KEY, [*FILE_ORDER, "position"]
    )
    mapping = lists.first("op_codes", lambda entry: entry["op_code"] == col("op_code"))
    return with_link(latest, links, "booking", "inner", op_codes="op_codes").select(
        *_VENDOR_KEY,
        "vin",
        mapping["service_type"].alias("service_type"),
        col("timeslot").alias("local_slot"),
    )


def booking_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Record valid new bookings under the vendor's code, apply reschedules, and return every booking's fate.

    A booking needs a vehicle, a way to reach the customer, an active link with a valid time zone, a
    service type that the dealer has mapped and a readable slot; the first thing it lacks is its
    outcome. Reads `booking_requests` and keeps `bookings`, `booking_consumers` and `booking_vehicles`.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("booking_load") as run:
        requests = run.unseen(
            read_table(spark, source, "booking_requests", landed), "request_id"
        )
        judged = run.stage(validate_requests(requests, read_links(spark, source)))
        run.quarantine(judged.select(*requests.columns, "reason"))
        booked = (
            filter_accepted(judged)
            .where("kind = 'create'")
            .selectExpr("*", "0L AS reschedules", "'Active' AS status")
        )
        run.append(BOOKING_CONSUMERS, booked)
        run.append(BOOKING_VEHICLES, booked)
        moves = judged.where("kind = 'reschedule' AND slot_at IS NOT NULL").where(
            is_non_empty("appointment_ref")
        )
        touched = BOOKINGS.conform(booked).union(
            semi_join(run.read(BOOKINGS), moves, _APPOINTMENT_KEY)
        )
        run.upsert(BOOKINGS, rescheduled(touched, moves))

    stored = warehouse.read(BOOKINGS).selectExpr(
        "request_id", "'booked' AS outcome", "op_code", "slot_at", "reschedules"
    )
    refused = warehouse.read("booking_load_quarantine").selectExpr(
        "request_id", "reason AS outcome"
    )
    return stored.unionByName(refused, allowMissingColumns=True)


def booking_reconcile(
    spark: SparkSession, source: str, target: str | None = None, *, now: datetime | str
) -> DataFrame:
    """Compare bookings with the vendor's list. One that it dropped is Closed if its slot has passed, else Lost.

    Runs `booking_load` first and writes the statuses back to `bookings`; `now` divides past from
    future. The result also has the appointments that only the vendor knows, which were made elsewhere.
    """
    warehouse = Warehouse(spark, target)
    booking_load(spark, source, warehouse.root)
    held = materialize(
        vendor_appointments(
            read_feed(spark, source, "vendor_appointments"), read_links(spark, source)
        )
    )
    with warehouse.run("booking_reconcile") as run:
        bookings = run.read(BOOKINGS)
        status = (
            when(col("is_held"), "Active")
            .when(col("slot_at") < to_aware_datetime(now), "Closed")
            .otherwise("Lost")
        )
        compared = flag_matches(bookings, held, _VENDOR_KEY, "is_held")
        run.upsert(
            BOOKINGS,
            compared.where(status != col("status")).withColumn("status", status),
        )

    ours = compared.select(
        *_VENDOR_KEY,
        "request_id",
        when(col("is_held"), "both").otherwise("stored").alias("found_in"),
        status.alias("status"),
        "vin",
        "service_type",
        format_iso_timestamp("slot_at", "zone").alias("local_slot"),
    )
    theirs = anti_join(held, bookings, _VENDOR_KEY).selectExpr(
        "*", "'vendor' AS found_in", "'Active' AS status"
    )
    return ours.unionByName(theirs, allowMissingColumns=True)


def booking_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    filters: Filters | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Serve each dealer link's bookings in the order of their slots, in pages, with consumer and vehicle.

    `filters` can name any column, such as `vin`, `status` or `phone`, and one that names none is
    refused. Slots are shown on the dealer's clock. Without a target, `source` is loaded first.
    """
    root = Warehouse(spark, target).root
    if not target:
        booking_load(spark, source, root)
    warehouse = Warehouse.existing(spark, root)
    filters = dict(filters or {})
    bookings = (
        warehouse.read(BOOKINGS)
        .join(warehouse.read(BOOKING_CONSUMERS), "request_id")
        .join(warehouse.read(BOOKING_VEHICLES).drop("vin"), "request_id")
    )
    for name in filters.keys() & CASE_INSENSITIVE_FILTERS:
        bookings = bookings.where(matches_keyword(name, filters.pop(name)))
    matches = materialize(apply_filters(bookings, filters, strict=True))
    return paginate(matches, ["link_id"], ["slot_at", "request_id"], page_size).select(
        "link_id",
        "request_id",
        "page",
        "position",
        "total_records",
        "status",
        "service_type",
        format_iso_timestamp("slot_at", "zone").alias("local_slot"),
        struct("first_name", "last_name", "email", "phone").alias("consumer"),
        struct("vin", "model_year", "make", "model").alias("vehicle"),
    )
