"""Export new leads as Auto-lead Data Format (ADF) documents and JSON notifications.

Documents are written one per line, since a file per lead would create too many small files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    format_string,
    hour,
    lit,
    minute,
    size,
    upper,
    when,
)

from forecourt.functions import lists
from forecourt.functions.base import alias_columns, recode, make_struct
from forecourt.functions.text import (
    first_non_empty,
    extract_last_digits,
    null_to_empty,
    empty_to_null,
)
from forecourt.functions.times import format_iso_timestamp, to_local_timestamp
from forecourt.functions.xml_text import render_element, render_value_element
from forecourt.operators.joins import lookup_join
from forecourt.operators.rules import filter_accepted
from forecourt.plans.crm.activities import validate_activities
from forecourt.plans.crm.catalog import (
    LEAD_KEY,
    deduplicate_lead_messages,
    get_new_leads,
)
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.links import brand, with_link, time_zone_or_utc
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.layouts import FolderOutput
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

# Placeholders that manufacturer lead programs expect for missing values.
DEFAULT_NAME_BY_BRAND = {"Avrelle": "Anonymous", "Brontac": "Not Available"}
DEFAULT_VALUES = {"postal_code": "00000", "model": "Any/All", "model_year": "2025"}
BOOKING_REQUEST_TEMPLATE = "The customer would like an appointment.\nDate: %s\nTime: %s"

ADF_OUTBOX = FolderOutput("adf_outbox", by=["dealer_code"], format="text")
BRAND_OUTBOX = FolderOutput(
    "brand_adf_outbox", by=["brand", "dealer_code"], format="text"
)
APPOINTMENT_OUTBOX = FolderOutput(
    "appointment_adf_outbox", by=["dealer_code"], format="text"
)
WEBHOOK_OUTBOX = FolderOutput("webhook_outbox", format="json")

_VEHICLE_COLUMNS = ("model_year", "make", "model", "vin", "stock_no")
_CUSTOMER_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "city",
    "postal_code",
    "lead_comment",
)
_ADF_COLUMNS = (
    "crm_lead_id",
    "request_date",
    *_VEHICLE_COLUMNS,
    *_CUSTOMER_COLUMNS,
    "dealer_name",
)


def build_adf_document() -> Column:
    """Build a single-line ADF document from the standard lead record columns."""
    vehicle = render_element(
        "vehicle",
        render_value_element("year", "model_year", required=True),
        render_value_element("make", "make", required=True),
        render_value_element("model", "model", required=True),
        render_value_element("vin", "vin"),
        render_value_element("stock", "stock_no"),
    )
    contact = render_element(
        "contact",
        render_value_element('name part="first"', "first_name"),
        render_value_element('name part="last"', "last_name"),
        render_value_element("email", "email"),
        render_value_element("phone", "phone"),
        render_element(
            "address",
            render_value_element("city", "city"),
            render_value_element("postalcode", "postal_code"),
        ),
    )
    prospect = render_element(
        "prospect",
        render_value_element("id", "crm_lead_id"),
        render_value_element("requestdate", "request_date"),
        vehicle,
        render_element(
            "customer", contact, render_value_element("comments", "lead_comment")
        ),
        render_element(
            "vendor",
            render_element("contact", render_value_element("name", "dealer_name")),
        ),
    )
    return concat(
        lit('<?xml version="1.0"?><?adf version="1.0"?>'),
        render_element("adf", prospect),
    )


def build_dealer_documents(leads: DataFrame, links: DataFrame) -> DataFrame:
    """Build an ADF document for each lead whose dealer has a CRM link."""
    columns = {
        "value_count": size(lists.filter_non_empty(array(*_ADF_COLUMNS))),
        "document": build_adf_document(),
    }
    return _with_adf_values(leads, links).select(
        "message_id", "dealer_code", "link_id", "request_date", *alias_columns(columns)
    )


def build_brand_documents(leads: DataFrame, links: DataFrame) -> DataFrame:
    """Fill missing values and build an ADF document for each lead whose dealer is in a brand's program."""
    defaults = {
        "first_name": recode("brand", DEFAULT_NAME_BY_BRAND),
        "last_name": recode("brand", DEFAULT_NAME_BY_BRAND),
        "make": col("brand"),
        **{name: lit(value) for name, value in DEFAULT_VALUES.items()},
    }
    columns = {
        name: first_non_empty(name, default) for name, default in defaults.items()
    }
    columns |= {
        "email": null_to_empty("email"),
        "vin": null_to_empty("vin"),
        "phone": null_to_empty(extract_last_digits("phone", 10)),
    }
    return (
        _with_adf_values(leads, links)
        .where(col("brand").isin(*DEFAULT_NAME_BY_BRAND))
        .withColumns(columns)
        .select(
            "message_id",
            "dealer_code",
            "brand",
            "first_name",
            "last_name",
            "postal_code",
            "email",
            "phone",
            "make",
            "model",
            "model_year",
            "vin",
            build_adf_document().alias("document"),
        )
    )


def build_appointment_requests(
    activities: DataFrame, leads: DataFrame, links: DataFrame
) -> DataFrame:
    """Build the lead's ADF document for each appointment, with the dealer-local date and time in its comments."""
    appointments = activities.where("activity_type = 'appointment'").select(
        *LEAD_KEY, "message_id", "due_at"
    )
    lead_details = _with_adf_values(leads, links).drop("message_id")
    local_due_at = to_local_timestamp("due_at", coalesce("zone", lit("UTC")))
    scheduled = lookup_join(appointments, lead_details, LEAD_KEY, "inner").withColumns(
        {
            "appointment_date": upper(
                date_format(local_due_at.cast("date"), "dd-MMM-yyyy")
            ),
            "appointment_time": format_string(
                "%d:%02d %s",
                (hour(local_due_at) + 11) % 12 + 1,
                minute(local_due_at),
                when(hour(local_due_at) < 12, "AM").otherwise("PM"),
            ),
        }
    )
    request = format_string(
        BOOKING_REQUEST_TEMPLATE, "appointment_date", "appointment_time"
    )
    return scheduled.withColumn(
        "lead_comment", concat_ws("\n\n", request, empty_to_null("lead_comment"))
    ).select(
        "message_id",
        *LEAD_KEY,
        "appointment_date",
        "appointment_time",
        build_adf_document().alias("document")
    )


def build_notifications(leads: DataFrame, links: DataFrame) -> DataFrame:
    """Build a nested notification payload for each lead whose dealer has a CRM link."""
    vehicle = lists.first("vehicles")
    columns = {
        "notified_at": format_iso_timestamp("landed_at"),
        "lead_status": null_to_empty("lead_status"),
        "lead_type": null_to_empty("origin"),
        "first_name": null_to_empty("first_name"),
        "last_name": null_to_empty("last_name"),
        "lead_info": make_struct(
            lead_id="crm_lead_id",
            phones=array(
                make_struct(phone_type=lit("Cell"), phone_number=null_to_empty("phone"))
            ),
            emails=array(null_to_empty("email")),
        ),
        "vehicle_info": make_struct(
            **{
                name: null_to_empty(vehicle[name])
                for name in ("vin", "model_year", "make", "model")
            }
        ),
    }
    return with_link(leads, links, "crm", "inner", dealer_id="dealer_id").select(
        "message_id", "dealer_id", *alias_columns(columns)
    )


def lead_adf_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Render each new lead as an ADF document for its dealer's CRM.

    Each document contains the lead's first vehicle, the customer's details and comments, and the dealer name.
    Writes `adf_outbox` partitioned by dealer and returns the new documents.
    """
    with Warehouse(spark, target).run("lead_adf_export") as run:
        leads = get_new_leads(run, read_table(spark, source, "lead_records", landed))
        documents = materialize(
            build_dealer_documents(leads, read_links(spark, source))
        )
        run.publish(ADF_OUTBOX, documents.select(*ADF_OUTBOX.by, "document"))
    return documents.drop("dealer_code")


def lead_brand_adf_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Render new leads for manufacturer lead programs, which reject documents with missing values.

    Only includes dealers in the program of a brand in `DEFAULT_NAME_BY_BRAND`. Missing values are filled
    with the program's placeholders, and phone numbers are truncated to their last ten digits. Writes
    `brand_adf_outbox` partitioned by brand and dealer.
    """
    with Warehouse(spark, target).run("lead_brand_adf_export") as run:
        leads = get_new_leads(run, read_table(spark, source, "lead_records", landed))
        documents = materialize(build_brand_documents(leads, read_links(spark, source)))
        run.publish(BRAND_OUTBOX, documents.select(*BRAND_OUTBOX.by, "document"))
    return documents.drop("dealer_code")


def appointment_adf_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Export appointment booking requests to dealers as ADF, which any CRM can ingest.

    Each valid appointment activity produces its lead's document, with the dealer-local date and time
    prepended to the comments. Writes `appointment_adf_outbox` partitioned by dealer and returns the new documents.
    """
    links = read_links(spark, source)
    leads = deduplicate_lead_messages(
        read_table(spark, source, "lead_records", LandingRange(end=landed.end))
    )
    with Warehouse(spark, target).run("appointment_adf_export") as run:
        changes = run.unseen(
            read_table(spark, source, "lead_changes", landed), "message_id"
        )
        documents = materialize(
            build_appointment_requests(
                filter_accepted(validate_activities(changes, leads, links)),
                leads,
                links,
            )
        )
        run.publish(
            APPOINTMENT_OUTBOX, documents.select(*APPOINTMENT_OUTBOX.by, "document")
        )
    return documents


def lead_webhook_payloads(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Build the webhook payloads that notify downstream products of new leads.

    Receivers expect every field to be present, so null strings are sent as ''. Writes one JSON document per
    lead to `webhook_outbox` and returns the new payloads.
    """
    with Warehouse(spark, target).run("lead_webhook_payloads") as run:
        leads = get_new_leads(run, read_table(spark, source, "lead_records", landed))
        payloads = materialize(build_notifications(leads, read_links(spark, source)))
        run.publish(WEBHOOK_OUTBOX, payloads)
    return payloads


def _with_adf_values(leads: DataFrame, links: DataFrame) -> DataFrame:
    linked = with_link(
        leads,
        links,
        "crm",
        "inner",
        dealer_name="dealer_name",
        brand=brand(),
        zone=time_zone_or_utc(),
    )
    vehicle_columns = {name: lists.first("vehicles")[name] for name in _VEHICLE_COLUMNS}
    return linked.withColumns(
        {
            **vehicle_columns,
            "request_date": concat(format_iso_timestamp("landed_at"), lit("Z")),
        }
    )
