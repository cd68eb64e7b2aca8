"""Validate lead update messages and apply them to leads as partial updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, posexplode, struct, when

from forecourt.functions import lists
from forecourt.functions.base import alias_columns, make_struct
from forecourt.functions.json_text import parse_json
from forecourt.functions.text import is_non_empty, empty_to_null
from forecourt.operators.dedupe import last_per_key
from forecourt.operators.joins import flag_matches, lookup_join
from forecourt.operators.mapping import with_computed
from forecourt.operators.rules import (
    filter_accepted,
    first_matching_rule,
    validate_rows,
)
from forecourt.plans.crm.catalog import (
    IGNORED_LEADS,
    LEAD_KEY,
    LEADS,
    filter_applicable_changes,
    merge_leads,
    read_changes,
    get_lead_batch,
)
from forecourt.sources.landing import ALL_TIME, MESSAGE_ORDER, LandingRange
from forecourt.sources.links import with_link
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

_LEAD_KEY_SCHEMA = "dealer_code string, crm_lead_id string"
PENDING_UPDATES = Table(
    "waiting_lead_updates",
    f"{SCHEMAS['lead_changes']}, outcome string, lead_message_id bigint",
    key=["message_id"],
)
LEAD_METADATA = Table(
    "lead_metadata",
    f"{_LEAD_KEY_SCHEMA}, name string, value string",
    key=(*LEAD_KEY, "name"),
)
LEAD_VINS = Table(
    "lead_vins",
    f"{_LEAD_KEY_SCHEMA}, lead_id string, is_change boolean, landed_at timestamp, message_id bigint, pos int, vin string",
)

_TEXT_COLUMNS = ["lead_status", "lead_source", "lead_comment"]
_CHANGE_SCHEMA = """struct<
    lead_status:string, lead_source:string, lead_comment:string, crm_consumer_id:string,
    metadata:map<string,string>, vehicles:array<struct<vin:string>>>"""
_HISTORY_ORDER = ("is_change", *MESSAGE_ORDER)


def ignore_offline_leads(run: Run, messages: DataFrame) -> DataFrame:
    """Add non-internet leads to the ignore list, and return the full list."""
    offline = messages.where(
        ~col("origin").eqNullSafe("Internet") & is_non_empty("crm_lead_id")
    ).select(*LEAD_KEY)
    run.insert_missing(IGNORED_LEADS, offline.distinct())
    return run.read(IGNORED_LEADS).union(offline)


def classify_updates(
    changes: DataFrame, leads: DataFrame, ignored_leads: DataFrame, links: DataFrame
) -> DataFrame:
    """Add an `outcome` to each change, plus the lead's first message ID for 'early' and 'ready' changes."""
    first_messages = leads.selectExpr(
        *LEAD_KEY, "struct(message_id, landed_at) AS lead"
    )
    flagged = with_computed(
        changes, is_unreadable=parse_json("payload", "map<string,variant>").isNull()
    )
    enriched = flag_matches(
        lookup_join(with_link(flagged, links, "crm"), first_messages, LEAD_KEY),
        ignored_leads,
        LEAD_KEY,
        "is_ignored",
    )
    outcome = first_matching_rule(
        no_dealer=col("link_id").isNull(),
        unreadable=col("is_unreadable"),
        ignored=col("is_ignored"),
        unknown=col("lead").isNull(),
        early=expr("lead.landed_at > landed_at"),
    ).otherwise("ready")
    return enriched.withColumn("outcome", outcome).selectExpr(
        *changes.columns,
        "outcome",
        "if(outcome IN ('early', 'ready'), lead.message_id, NULL) AS lead_message_id",
    )


def apply_lead_changes(
    run: Run, messages: DataFrame, changes: DataFrame, consumers: DataFrame
) -> None:
    """Store new leads and apply new changes. A lead can only be reassigned to one of `consumers`."""
    leads = get_lead_batch(run, messages, *_TEXT_COLUMNS, "metadata", "vehicles")
    applicable = filter_applicable_changes(
        read_changes(changes, ["lead"], _CHANGE_SCHEMA, _TEXT_COLUMNS), leads.known
    )
    with_consumer_id = applicable.withColumn(
        "crm_consumer_id", empty_to_null("change.crm_consumer_id")
    )
    flagged = flag_matches(
        with_consumer_id, consumers, ["dealer_code", "crm_consumer_id"], "_known"
    )
    validated = run.stage(
        validate_rows(
            flagged, unknown_consumer=is_non_empty("crm_consumer_id") & ~col("_known")
        ).drop("_known")
    )
    run.quarantine(validated.drop("change"))

    is_valid = col("reason").isNull()
    update_columns = {
        **{name: when(is_valid, col(f"change.{name}")) for name in _TEXT_COLUMNS},
        "crm_consumer_id": when(
            is_valid & is_non_empty("crm_consumer_id"),
            make_struct(value="crm_consumer_id"),
        ),
    }
    counters = {
        "applied": is_valid.cast("bigint"),
        "refused": (~is_valid).cast("bigint"),
    }
    merge_leads(
        run, leads.new, validated.withColumns(update_columns | counters), list(counters)
    )

    def build_history_entries(
        df: DataFrame, is_change: bool, metadata, vins
    ) -> DataFrame:
        columns = {
            "is_change": lit(is_change),
            "metadata": metadata,
            "vins": lists.filter_non_empty(vins),
        }
        return df.select(*LEAD_KEY, "lead_id", *MESSAGE_ORDER, *alias_columns(columns))

    history = build_history_entries(
        leads.new, False, parse_json("metadata", "map<string,string>"), "vehicles.vin"
    ).union(
        build_history_entries(
            filter_accepted(validated), True, "change.metadata", "change.vehicles.vin"
        )
    )
    metadata_entries = history.select(
        *LEAD_KEY, *_HISTORY_ORDER, explode("metadata").alias("name", "value")
    )
    run.upsert(
        LEAD_METADATA, last_per_key(metadata_entries, LEAD_METADATA.key, _HISTORY_ORDER)
    )
    run.append(LEAD_VINS, history.select("*", posexplode("vins").alias("pos", "vin")))


def build_lead_documents(warehouse: Warehouse) -> DataFrame:
    """Return each lead that has a CRM ID, joined with its metadata and VINs."""
    metadata = warehouse.read(LEAD_METADATA).groupBy(*LEAD_KEY)
    vins = warehouse.read(LEAD_VINS).groupBy(*LEAD_KEY)
    return (
        warehouse.read(LEADS)
        .where("applied IS NOT NULL")
        .drop("metadata")
        .join(
            metadata.agg(
                lists.collect_sorted_set(struct("name", "value")).alias("metadata")
            ),
            [*LEAD_KEY],
            "left",
        )
        .join(
            vins.agg(
                lists.collect_in_order("vin", *_HISTORY_ORDER, "pos").alias("vins")
            ),
            [*LEAD_KEY],
            "left",
        )
        .withColumns(
            {name: lists.null_to_empty_array(name) for name in ("metadata", "vins")}
        )
        .select(
            *LEAD_KEY,
            "crm_consumer_id",
            *_TEXT_COLUMNS,
            "metadata",
            "vins",
            "applied",
            "refused",
        )
    )


def lead_update_screen(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Classify new updates as ready, ignored, failed or pending, and retry updates for unknown leads.

    The outcomes are 'no_dealer', 'unreadable', 'ignored' for offline leads, 'unknown', 'early' for an
    update that landed before its lead, and 'ready'. Maintains `ignored_leads` and `waiting_lead_updates`,
    and returns the outcomes of this run.
    """
    messages = read_table(spark, source, "lead_records", landed)
    with Warehouse(spark, target).run("lead_update_screen") as run:
        changes = run.unseen(
            read_table(spark, source, "lead_changes", landed), "message_id"
        )
        retries = (
            run.read(PENDING_UPDATES)
            .where("outcome = 'unknown'")
            .select(*changes.columns)
        )
        leads = get_lead_batch(run, messages).known
        ignored_leads = ignore_offline_leads(run, messages)
        classified = classify_updates(
            changes.distinct().union(retries),
            leads,
            ignored_leads,
            read_links(spark, source),
        )
        classified = materialize(classified)
        is_pending = col("outcome").isin("early", "unknown")
        run.upsert(
            PENDING_UPDATES,
            classified.where(is_pending),
            classified.where(~is_pending).join(retries, "message_id", "semi"),
        )
    return classified.select("message_id", "outcome", "lead_message_id")


def lead_update_apply(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Apply partial updates to leads: overwrite only supplied fields, upsert metadata by key, and append vehicles.

    A change that would reassign a lead to a consumer unknown to its dealer is rejected entirely and
    quarantined. Maintains `leads`, `lead_metadata` and `lead_vins`, and returns each lead with its
    metadata and VINs.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("lead_update_apply") as run:
        apply_lead_changes(
            run,
            messages=read_table(spark, source, "lead_records", landed),
            changes=run.unseen(
                read_table(spark, source, "lead_changes", landed), "message_id"
            ),
            consumers=read_table(spark, source, "lead_records"),
        )
    return build_lead_documents(warehouse)
