"""Ingest full lead records polled from a CRM."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    lit,
    struct,
    transform,
    when,
)

from forecourt.functions import lists
from forecourt.functions.base import make_struct
from forecourt.functions.numbers import to_int
from forecourt.functions.text import empty_to_null
from forecourt.functions.times import parse_iso_instant
from forecourt.operators.joins import flag_matches, lookup_join
from forecourt.operators.rules import filter_accepted, filter_rejected, validate_rows
from forecourt.plans.crm.catalog import LEADS, with_lead_id_and_source
from forecourt.plans.crm.consumers import merge_consumers
from forecourt.plans.crm.lead_formats import POLLED_LEAD_SCHEMA, validate_polled_leads
from forecourt.plans.crm.leads import insert_leads
from forecourt.plans.crm.salespersons import apply_mentions, starting_mentions
from forecourt.sources.documents import (
    RECORD_METADATA_COLUMNS,
    parse_json_documents,
    explode_records,
)
from forecourt.sources.landing import ALL_TIME, FILE_ORDER, LandingRange
from forecourt.sources.links import with_link
from forecourt.sources.tables import read_feed, read_links
from forecourt.storage.layouts import Table
from forecourt.storage.warehouse import Warehouse

FEED = "lead_poll"
# Snapshot of each inserted lead at poll time; the shared tables hold its current state.
POLLED_LEADS = Table(
    "polled_leads",
    """file_id bigint, position int, link_id bigint, crm_lead_id string, crm_consumer_id string, lead_ts timestamp,
    email string, phone string, lead_status string, lead_comment string, salesperson_id string,
    salesperson_last string,
    vehicles array<struct<vin:string, make:string, model:string, model_year:int, vehicle_condition:string>>""",
)

_DEDUP_KEY = ["link_id", "crm_lead_id"]


def read_polls(files: DataFrame, links: DataFrame) -> DataFrame:
    """Parse poll files into one row per lead, with any rejection `reason`, plus one row per rejected file."""
    polls = with_link(
        parse_json_documents(
            files, f"struct<since:string, leads:array<{POLLED_LEAD_SCHEMA}>>"
        ),
        links,
        "crm",
    )
    polls = validate_rows(polls, unknown_dealer=col("link_id").isNull())
    records = explode_records(
        polls,
        "document.leads",
        link_id=col("link_id"),
        since=parse_iso_instant("document.since"),
    )

    def normalize_vehicle(vehicle: Column) -> Column:
        return make_struct(
            **{
                field: empty_to_null(vehicle[field])
                for field in ("vin", "make", "model")
            },
            model_year=to_int(vehicle["year"]),
            vehicle_condition=when(vehicle["isNew"], "New").when(
                ~vehicle["isNew"], "Used"
            ),
        )

    salesperson_id, first_name, last_name = (
        empty_to_null(f"record.agent.{field}")
        for field in ("userID", "givenName", "familyName")
    )
    full_name = empty_to_null(concat_ws(" ", first_name, last_name))
    salesperson = make_struct(
        salesperson_id=salesperson_id, name=full_name, is_primary=lit(True)
    )
    columns = {
        "lead_status": empty_to_null("record.status.status"),
        "lead_comment": empty_to_null("record.firstNote.note"),
        "salesperson_id": salesperson_id,
        "salesperson_last": last_name,
        "salespersons": when(salesperson_id.isNotNull(), array(salesperson)),
        "vehicles": transform(
            array_compact(lists.null_to_empty_array("record.vehiclesOfInterest")),
            normalize_vehicle,
        ),
    }
    return (
        validate_polled_leads(records, col("since"))
        .withColumns(columns)
        .drop("record", "since")
    )


def flag_known_leads(leads: DataFrame, existing_leads: DataFrame) -> DataFrame:
    """Flag leads as 'known' if their id is stored or seen earlier, as polls overlap. Leads with no id are always new."""
    arrival_order = struct(*FILE_ORDER, "position")
    first_occurrences = (
        filter_accepted(leads)
        .groupBy(*_DEDUP_KEY)
        .agg(F.min(arrival_order).alias("first"))
    )
    joined = lookup_join(
        leads,
        flag_matches(first_occurrences, existing_leads, _DEDUP_KEY, "is_stored"),
        _DEDUP_KEY,
    )
    return validate_rows(
        joined, known=col("is_stored") | (col("first") < arrival_order)
    ).drop("first", "is_stored")


def polled_lead_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Load deduplicated leads from each poll's `since` time onward, with status, comment, vehicles and salesperson.

    Reads the `lead_poll` feed and accepts online leads with contact details and an active dealer. Writes them to the
    tables shared by `lead_load` and the update jobs, and upserts `crm_consumers`. Unparseable files and unknown
    dealers are quarantined, and dropped leads are counted by reason. Maintains and returns `polled_leads`.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("polled_lead_load") as run:
        files = run.unseen(read_feed(spark, source, FEED, landed), "file_id")
        validated = run.stage(
            flag_known_leads(
                run.stage(read_polls(files, read_links(spark, source))), run.read(LEADS)
            )
        )
        run.quarantine(
            validated.where("position IS NULL").select(*RECORD_METADATA_COLUMNS)
        )
        run.report(
            "dropped",
            filter_rejected(validated)
            .where("position IS NOT NULL")
            .groupBy("reason")
            .count(),
        )
        run.append(POLLED_LEADS, filter_accepted(validated))

        vehicles_with_string_year = transform(
            "vehicles",
            lambda vehicle: vehicle.withField(
                "model_year", vehicle["model_year"].cast("string")
            ),
        )
        leads = with_lead_id_and_source(
            filter_accepted(validated).withColumnRenamed("file_id", "message_id"),
            FEED,
            "position",
        )
        insert_leads(run, leads.withColumn("vehicles", vehicles_with_string_year))
        # Polls carry no consent data, so they must not overwrite an existing opt-out.
        merge_consumers(run, leads.drop("email_optin"))
        apply_mentions(run, starting_mentions(leads))
    return warehouse.read(POLLED_LEADS)
