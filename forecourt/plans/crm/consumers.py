"""CRM consumers: creating them from leads, patching them, and resolving merged ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, count, explode, lit, when

from forecourt.functions import lists
from forecourt.functions.text import empty, is_non_empty, empty_to_null
from forecourt.operators.components import connected_components
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import anti_join, lookup_join
from forecourt.operators.merge import MergePolicy, merge_versions, apply_patches
from forecourt.operators.rules import filter_accepted, validate_rows
from forecourt.plans.crm.catalog import (
    filter_applicable_changes,
    with_lead_id_and_source,
    read_changes,
    get_lead_batch,
)
from forecourt.plans.crm.lead_formats import is_missing_contact_info
from forecourt.sources.landing import ALL_TIME, MESSAGE_ORDER, LandingRange
from forecourt.sources.links import with_link
from forecourt.sources.tables import read_links, read_table
from forecourt.storage.layouts import Table
from forecourt.storage.run import Run
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

_TEXT_COLUMNS = ["first_name", "last_name", "email", "phone", "city", "postal_code"]
_CONSENT_COLUMNS = ["email_optin", "sms_optin"]
CONSUMERS = Table(
    "crm_consumers",
    """consumer_id bigint, first_message_id bigint, link_id bigint, crm_consumer_id string, only_for string,
    messages bigint, first_name string, last_name string, email string, phone string, city string,
    postal_code string, email_optin boolean, sms_optin boolean""",
    # Consumers without a CRM id can't be matched across leads, so `only_for` keys them by lead id.
    key=("link_id", "crm_consumer_id", "only_for"),
)
# Leads and patches share one version order, so the result doesn't depend on which job runs first.
_VERSION_ORDER = ("landed_at", "is_patch", "message_id")

PATCHABLE_COLUMNS = ["last_name", "email", "phone", "sms_optin"]
CONTACTS = Table(
    "crm_consumer_contacts",
    """dealer_code string, crm_consumer_id string, last_name string, email string, phone string,
    sms_optin boolean, patches bigint""",
    key=("dealer_code", "crm_consumer_id"),
)


def consumer_key() -> dict[str, Column]:
    """Return the columns that, with `link_id`, form the join key from a lead to its consumer."""
    fallback_key = when(empty("crm_consumer_id"), col("lead_id"))
    return {
        "crm_consumer_id": empty_to_null("crm_consumer_id"),
        "only_for": fallback_key,
    }


def merge_consumers(run: Run, leads: DataFrame) -> None:
    """Upsert consumers using the attributes present in `leads`."""
    text_columns, consent_columns = (
        [name for name in names if name in leads.columns]
        for names in (_TEXT_COLUMNS, _CONSENT_COLUMNS)
    )
    version_metadata = {
        "first_message_id": col("message_id"),
        "messages": lit(1),
        "is_patch": lit(False),
    }
    versions = leads.withColumns(
        {name: empty_to_null(name) for name in text_columns}
        | consumer_key()
        | version_metadata
    )
    policy = MergePolicy(
        first=["first_message_id"],
        latest_known=text_columns + consent_columns,
        total=["messages"],
    )
    run.merge(CONSUMERS, versions, _VERSION_ORDER, policy, id_column="consumer_id")


def read_stored_consumers(warehouse: Warehouse) -> DataFrame:
    """Read stored consumers, excluding patch-only rows whose lead has not been loaded yet."""
    return warehouse.read(CONSUMERS).where("messages IS NOT NULL")


def build_alias_groups(messages: DataFrame) -> DataFrame:
    """Return each CRM consumer id in `messages` with its alias group's smallest id, size and lead count."""
    messages_with_id = messages.where(
        is_non_empty("crm_consumer_id")
    ).withColumnsRenamed({"dealer_code": "scope", "crm_consumer_id": "a"})
    edges = messages_with_id.select(
        "scope",
        "a",
        explode(array_append(lists.filter_non_empty("merged_ids"), col("a"))).alias(
            "b"
        ),
    )
    nodes = edges.selectExpr("scope", "b AS node").distinct()
    members = lookup_join(nodes, connected_components(edges), ["scope", "node"])
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )

    leads = lookup_join(
        messages_with_id.selectExpr("scope", "a AS node", "crm_lead_id"),
        members,
        ["scope", "node"],
        "inner",
    )
    distinct_leads = leads.where(is_non_empty("crm_lead_id")).drop("node").distinct()
    groups = (
        members.unionByName(distinct_leads, allowMissingColumns=True)
        .groupBy("scope", "component")
        .agg(
            F.min("node").alias("group_id"),
            count("node").alias("group_size"),
            count("crm_lead_id").alias("group_leads"),
        )
    )
    return lookup_join(members, groups, ["scope", "component"], "inner").selectExpr(
        "scope AS dealer_code",
        "node AS consumer_id",
        "group_id",
        "group_size",
        "group_leads",
    )


def crm_consumer_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Upsert consumers from new leads, updating only the attributes each lead supplies.

    Consent is the exception: it always comes from the latest lead and defaults to true when null.
    Leads with no contact details or an unknown dealer are quarantined. Maintains and returns
    `crm_consumers`.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("crm_consumer_upsert") as run:
        messages = run.unseen(
            read_table(spark, source, "lead_records", landed), "message_id"
        )
        consumers = messages.select(
            *MESSAGE_ORDER,
            "dealer_code",
            "crm_consumer_id",
            *_TEXT_COLUMNS,
            *_CONSENT_COLUMNS
        ).distinct()
        linked = with_link(consumers, read_links(spark, source), "crm")
        validated = validate_rows(
            linked,
            no_contact=is_missing_contact_info(),
            no_dealer=col("link_id").isNull(),
        )
        run.quarantine(validated)
        consents = {name: coalesce(name, lit(True)) for name in _CONSENT_COLUMNS}
        merge_consumers(
            run,
            with_lead_id_and_source(filter_accepted(validated)).withColumns(consents),
        )
    return read_stored_consumers(warehouse).drop("consumer_id", "only_for")


def crm_consumer_patch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Apply partial updates to the contact details of active dealers' consumers; an explicit null clears a field.

    Each update references a lead and applies to that lead's consumer; only `PATCHABLE_COLUMNS` can change.
    Updates are merged into `crm_consumers`, where consent stays withdrawn until a later lead or patch restores it.
    Updates for inactive dealers are reported. Maintains and returns `crm_consumer_contacts`, which holds each
    consumer's initial contact details with only the patches applied.
    """
    messages = read_table(spark, source, "lead_records", landed)
    warehouse = Warehouse(spark, target)
    with warehouse.run("crm_consumer_patch") as run:
        changes = run.unseen(
            read_table(spark, source, "lead_changes", landed), "message_id"
        )
        payload_schema = (
            "struct<last_name:string, email:string, phone:string, sms_optin:boolean>"
        )
        changes = with_link(
            read_changes(changes, ["consumer"], payload_schema, PATCHABLE_COLUMNS),
            read_links(spark, source),
            "crm",
        )
        run.report(
            "inactive_dealers",
            changes.where("link_id IS NULL").drop("change", "link_id"),
        )

        applicable_changes = filter_applicable_changes(
            changes.where("link_id IS NOT NULL"), get_lead_batch(run, messages).known
        )
        columns = [
            *CONTACTS.key,
            "link_id",
            "string(NULL) AS only_for",
            *MESSAGE_ORDER,
            "true AS is_patch",
            "change.*",
        ]
        versions = run.stage(
            applicable_changes.where(is_non_empty("crm_consumer_id")).selectExpr(
                *columns, "1 AS patches"
            )
        )
        run.merge(
            CONSUMERS,
            versions,
            _VERSION_ORDER,
            MergePolicy(latest_stated=PATCHABLE_COLUMNS),
            id_column="consumer_id",
        )

        patches = merge_versions(
            versions,
            CONTACTS.key,
            MESSAGE_ORDER,
            MergePolicy(latest_known=PATCHABLE_COLUMNS, total=["patches"]),
        )
        stored_contacts = run.read(CONTACTS)
        first_messages = first_per_key(
            messages.where(is_non_empty("crm_consumer_id")), CONTACTS.key, MESSAGE_ORDER
        )
        new_contacts = CONTACTS.conform(
            anti_join(first_messages, stored_contacts, CONTACTS.key).withColumn(
                "patches", lit(0).cast("bigint")
            )
        )
        run.upsert(
            CONTACTS,
            apply_patches(
                stored_contacts,
                new_contacts,
                patches,
                CONTACTS.key,
                counters=["patches"],
            ),
        )
    return warehouse.read(CONTACTS)


def consumer_alias_groups(spark: SparkSession, source: str) -> DataFrame:
    """Resolve merged CRM ids transitively into one group per consumer and dealer, with its size and lead count.

    When a CRM merges two consumers, it lists the old ids on their next lead. Groups are the connected
    components of those lists, and are identified by their smallest id. Returns one row per dealer and id.
    """
    return build_alias_groups(read_table(spark, source, "lead_records"))
