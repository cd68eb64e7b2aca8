"""The unified lead schema, plus tables and helpers shared by all lead jobs."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, struct
from pyspark.sql.types import StructType

from forecourt.functions.base import alias_columns, make_struct
from forecourt.functions.json_text import parse_json
from forecourt.functions.text import is_non_empty
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import anti_join, lookup_join
from forecourt.operators.mapping import with_computed
from forecourt.operators.merge import MergePolicy
from forecourt.plans.zones import Zone
from forecourt.sources.landing import MESSAGE_ORDER
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run

LEAD_KEY = ("dealer_code", "crm_lead_id")
# Only online enquiries are followed up; the dealer handles walk-ins and calls.
ONLINE_ORIGINS = ("Internet", "Third Party")

_SALESPERSON_SCHEMA = (
    "salesperson_id string, salesperson_first string, salesperson_last string"
)
LEAD_ZONE = Zone(
    "unified_leads",
    {
        "lead": """
            crm_lead_id string, lead_ts timestamp, lead_time string, time_guessed boolean, origin string,
            lead_source string, source_detail string, lead_status string, original_status string,
            lead_comment string, notes array<string>, api_version string""",
        "consumer": """
            crm_consumer_id string, first_name string, last_name string, email string, phone string,
            address string, city string, postal_code string, country string,
            email_optin boolean, sms_optin boolean""",
        "vehicle": """
            vin string, vins array<string>, stock_no string, make string, model string, model_year int, trim string,
            colour string, mileage int, vehicle_condition string, price double""",
        "trade_in": "trade_in_vin string, trade_in_make string, trade_in_model string, trade_in_year int",
        "salesperson": f"{_SALESPERSON_SCHEMA}, salesperson_role string",
    },
)
LEAD_EVENT_ZONE = Zone(
    "unified_lead_events",
    {
        "lead": "crm_lead_id string, event_id string, lead_status string, original_status string",
        "consumer": "crm_consumer_id string",
        "salesperson": _SALESPERSON_SCHEMA,
    },
)
# Tracks leads that aren't followed up, so their updates aren't treated as errors.
IGNORED_LEADS = Table(
    "ignored_leads", "dealer_code string, crm_lead_id string", key=LEAD_KEY
)

# Lead columns that later messages can update.
LEAD_STATE_COLUMNS = ("crm_consumer_id", "lead_status", "lead_source", "lead_comment")
_DELIVERED_LEAD_SCHEMA = """
    source string, message_id bigint, position int, landed_at timestamp, dealer_code string, crm_lead_id string,
    first_consumer_id string, link_id bigint, lead_ts timestamp, origin string, metadata string"""
# Load and update jobs share this table. `link_id` is set only once a load has accepted the lead, and each
# update job's counters are null until that job has processed the lead.
LEADS = Table(
    "leads",
    f"""lead_id string, {_DELIVERED_LEAD_SCHEMA}, {", ".join(f"{name} string" for name in LEAD_STATE_COLUMNS)},
    applied bigint, refused bigint, updates bigint, events bigint""",
    key=["lead_id"],
)


class LeadBatch(NamedTuple):
    """The first message of each lead new to a job (`new`), and the index of existing and new leads (`known`)."""

    new: DataFrame
    known: DataFrame


def lead_id(source: str = "lead_records", *position_columns: str) -> Column:
    """Build `lead_id` from the source and message id, plus `position_columns` for messages with multiple leads."""
    return concat_ws("/", lit(source), "message_id", *position_columns).alias("lead_id")


def with_lead_id_and_source(
    messages: DataFrame, source: str = "lead_records", *position_columns: str
) -> DataFrame:
    return messages.select(
        "*", lead_id(source, *position_columns), lit(source).alias("source")
    )


def merge_leads(
    run: Run,
    new_leads: DataFrame,
    changes: DataFrame | None = None,
    counters: Sequence[str] = (),
) -> None:
    """Insert `new_leads` unless already stored, and apply `changes` in arrival order regardless of job order.

    Each change has a `lead_id`, the `MESSAGE_ORDER` columns, the `counters`, and a struct<value> for each
    column in `LEAD_STATE_COLUMNS` that it sets.
    """
    new_leads = new_leads.withColumn("first_consumer_id", col("crm_consumer_id"))
    immutable_columns = [
        name
        for name in StructType.fromDDL(_DELIVERED_LEAD_SCHEMA).names
        if name in new_leads.columns
    ]
    initial_state = {
        name: make_struct(value=name) for name in LEAD_STATE_COLUMNS
    } | dict.fromkeys(counters, lit(0))
    initial_state["changed"] = expr(
        "struct(timestamp(NULL) AS landed_at, bigint(NULL) AS message_id)"
    )
    versions = new_leads.select(
        "lead_id", *immutable_columns, *alias_columns(initial_state)
    )
    if changes is not None:
        updated_columns = [
            name for name in LEAD_STATE_COLUMNS if name in changes.columns
        ]
        changes = changes.select(
            "lead_id",
            struct(*MESSAGE_ORDER).alias("changed"),
            *updated_columns,
            *counters,
        )
        versions = versions.unionByName(changes, allowMissingColumns=True)
    run.merge(
        LEADS,
        versions,
        ["changed"],
        MergePolicy(
            greatest=immutable_columns, latest_stated=LEAD_STATE_COLUMNS, total=counters
        ),
    )


def union_polled_leads(run: Run, known_leads: DataFrame) -> DataFrame:
    """Return one lead per dealer and CRM id with its `lead_id`, preferring `known_leads` over polled leads."""
    columns = [*LEAD_KEY, "crm_consumer_id", "landed_at"]
    polled_leads = first_per_key(
        run.read(LEADS).where("source <> 'lead_records'"), LEAD_KEY, MESSAGE_ORDER
    )
    return known_leads.select(*columns, lead_id()).union(
        anti_join(polled_leads, known_leads, LEAD_KEY).select(*columns, "lead_id")
    )


def deduplicate_lead_messages(messages: DataFrame) -> DataFrame:
    """Keep the first message per lead, since CRMs resend a lead when it is fetched again."""
    return first_per_key(
        messages.where(is_non_empty("crm_lead_id")), LEAD_KEY, MESSAGE_ORDER
    )


def get_new_leads(run: Run, messages: DataFrame) -> DataFrame:
    """Index unprocessed leads and return the full first message of each, for jobs that read the result once."""
    index = _get_lead_index_table(run)
    new_leads = anti_join(
        deduplicate_lead_messages(messages), run.read(index), LEAD_KEY
    )
    run.append(index, new_leads)
    return new_leads


def get_lead_batch(run: Run, messages: DataFrame, *columns: str) -> LeadBatch:
    """Like `get_new_leads`, but for jobs that reuse the result; selects only the index columns and `columns`."""
    index = _get_lead_index_table(run)
    new_leads = anti_join(
        deduplicate_lead_messages(messages.select(*index.schema.names, *columns)),
        run.read(index),
        LEAD_KEY,
    )
    if columns:
        new_leads = run.stage(new_leads)
        run.append(index, new_leads)
    else:
        new_leads = run.append(index, new_leads).result()
    return LeadBatch(
        with_lead_id_and_source(new_leads),
        run.read(index).unionByName(index.conform(new_leads)),
    )


def read_changes(
    changes: DataFrame,
    kinds: Collection[str],
    schema: str,
    patch_fields: Collection[str] = (),
) -> DataFrame:
    """Return distinct messages of the given `kinds`, with the payload parsed into `change` (null if malformed)."""
    messages = changes.where(col("kind").isin(*kinds)).distinct()
    return with_computed(messages, change=parse_json("payload", schema, patch_fields))


def filter_applicable_changes(changes: DataFrame, leads: DataFrame) -> DataFrame:
    """Keep parsed changes that landed no earlier than their lead, adding its `lead_id` and `crm_consumer_id`."""
    lead_arrivals = leads.select(
        *LEAD_KEY, lead_id(), "crm_consumer_id", col("landed_at").alias("_since")
    )
    matched = lookup_join(
        changes.where("change IS NOT NULL"), lead_arrivals, LEAD_KEY, "inner"
    )
    return matched.where("landed_at >= _since").drop("_since")


def _get_lead_index_table(run: Run) -> Table:
    """Return the job's lead index table. Each job has its own because jobs consume the feed independently."""
    schema = "dealer_code string, crm_lead_id string, crm_consumer_id string, message_id bigint, landed_at timestamp"
    return Table(f"{run.job}_leads", schema)
