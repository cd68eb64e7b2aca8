"""Consumer deletion and opt-out requests, and product replies to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    greatest,
    lit,
    struct,
    substring_index,
    when,
)

from forecourt.functions.base import is_true
from forecourt.functions.text import is_non_empty
from forecourt.functions.times import format_iso_timestamp
from forecourt.operators.joins import semi_join, lookup_join
from forecourt.operators.merge import MergePolicy, merge_versions
from forecourt.operators.ordered import running_last_non_null, aggregate_preceding_rows
from forecourt.operators.rules import (
    filter_accepted,
    first_matching_rule,
    validate_rows,
)
from forecourt.plans.cdp.profiles import PROFILE_KEY, PROFILES, score_update
from forecourt.sources.landing import ALL_TIME, MESSAGE_ORDER, LandingRange
from forecourt.sources.tables import read_table
from forecourt.storage.layouts import FolderOutput, Table
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

_REQUEST_SCHEMA = "message_id bigint, dealer_code string, ext_consumer_id string, request_type string, landed_at timestamp"
HANDLED_REQUESTS = Table(
    "privacy_audit", f"{_REQUEST_SCHEMA}, outcome string, complete boolean"
)
REQUEST_PROGRESS = Table(
    "privacy_progress",
    f"{_REQUEST_SCHEMA}, replies bigint, last_reply_id bigint, complete boolean, completed_at timestamp",
    key=["message_id"],
)
NOTICES = FolderOutput("privacy_notices", ["product"], "json")
RESPONSES = FolderOutput("privacy_responses", ["request_type"], "json")

_SUBJECT_KEY = (*PROFILE_KEY, "request_type")


def handle_requests(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each distinct privacy request with its `outcome`.

    A deletion request retains a profile that has data newer than the request; an opt-out does not. The
    first request that does not retain the profile deletes it, and later requests get 'no_profile'.
    """
    requests = messages.where(
        "kind = 'request' AND request_type IN ('delete', 'optout')"
    ).distinct()
    latest_data_at = greatest("created_at", "scored_at").alias("newest_data")
    joined = lookup_join(
        requests,
        profiles.where(is_non_empty("ext_consumer_id")).select(
            *PROFILE_KEY, latest_data_at
        ),
        PROFILE_KEY,
    )
    retains_profile = expr(
        "request_type = 'delete' AND newest_data > nvl(requested_at, landed_at)"
    )
    sort_key = struct(*MESSAGE_ORDER)
    deletions = joined.where(col("newest_data").isNotNull() & ~retains_profile).groupBy(
        *PROFILE_KEY
    )
    outcome = first_matching_rule(
        no_profile=col("newest_data").isNull() | (sort_key > col("deletion")),
        kept=retains_profile,
    )
    return (
        lookup_join(
            joined, deletions.agg(F.min(sort_key).alias("deletion")), PROFILE_KEY
        )
        .withColumn("outcome", outcome.otherwise("deleted"))
        .withColumn("complete", col("outcome") == "no_profile")
    )


def match_replies_to_requests(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign each reply the `request_id` of the latest preceding request with the same subject key."""
    request_rows = requests.where(is_non_empty("ext_consumer_id")).selectExpr(
        *_SUBJECT_KEY, *MESSAGE_ORDER, "message_id AS asked"
    )
    messages = replies.unionByName(request_rows, allowMissingColumns=True)
    assigned = aggregate_preceding_rows(
        messages, _SUBJECT_KEY, MESSAGE_ORDER, request_id=running_last_non_null("asked")
    )
    return validate_rows(
        assigned.where("asked IS NULL").drop("asked"),
        no_request=col("request_id").isNull(),
    )


def privacy_request_handling(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Update profiles, then process new requests, committing deletions, audit rows and notices together.

    The outcome is 'deleted', 'kept' (a deletion request for a profile with newer data) or
    'no_profile', which completes the request immediately. Updates `consumer_profiles`, writes
    `privacy_notices` partitioned by product, and returns the `privacy_audit` table.
    """
    warehouse = Warehouse(spark, target)
    score_update(spark, source, warehouse.root, landed)
    with warehouse.run("privacy_request_handling") as run:
        messages = run.unseen(
            read_table(spark, source, "privacy_messages", landed), "message_id"
        )
        audit_rows = run.append(
            HANDLED_REQUESTS, handle_requests(messages, run.read(PROFILES))
        ).result()
        deletions = audit_rows.where("outcome = 'deleted'").drop("outcome", "complete")
        run.delete(PROFILES, deletions)
        run.publish(
            NOTICES,
            deletions.withColumn("product", substring_index("ext_consumer_id", ":", 1)),
        )
    return warehouse.read(HANDLED_REQUESTS).drop("landed_at")


def privacy_request_completion(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Track request completion from product replies; the latest reply sets the status and may reopen a request.

    Each reply is matched to the latest preceding request with the same type and consumer. Unmatched
    replies are quarantined. Maintains and returns `privacy_progress`.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.run("privacy_request_completion") as run:
        messages = run.unseen(
            read_table(spark, source, "privacy_messages", landed), "message_id"
        ).distinct()
        new_requests = messages.where("kind = 'request'").selectExpr(
            *_SUBJECT_KEY, *MESSAGE_ORDER, "0L AS replies", "false AS complete"
        )
        replies, stored_requests = messages.where("kind = 'reply'"), run.read(
            REQUEST_PROGRESS
        )
        candidates = semi_join(stored_requests, replies, _SUBJECT_KEY).unionByName(
            new_requests, allowMissingColumns=True
        )
        replies = run.stage(match_replies_to_requests(replies, candidates))
        run.quarantine(replies)

        status_updates = filter_accepted(replies).select(
            struct(*MESSAGE_ORDER).alias("turn"),
            col("request_id").alias("message_id"),
            lit(1).alias("replies"),
            col("message_id").alias("last_reply_id"),
            is_true("completed").alias("complete"),
            when(col("completed"), col("landed_at")).alias("completed_at"),
        )
        # Requests have a null `turn`, so they sort before their replies.
        requests = semi_join(
            stored_requests, status_updates, ["message_id"]
        ).unionByName(new_requests, allowMissingColumns=True)
        policy = MergePolicy(
            first=[*_SUBJECT_KEY, "landed_at"],
            latest=["last_reply_id", "complete", "completed_at"],
            total=["replies"],
        )
        versions = requests.unionByName(status_updates, allowMissingColumns=True)
        run.upsert(
            REQUEST_PROGRESS, merge_versions(versions, ["message_id"], ["turn"], policy)
        )
    return warehouse.read(REQUEST_PROGRESS).drop(*_SUBJECT_KEY, "landed_at")


def privacy_response_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landed: LandingRange = ALL_TIME,
) -> DataFrame:
    """Export new product replies to the partner that made the privacy request.

    Each response contains the matching request id and '1' if the request was completed, otherwise
    '0'. Writes `privacy_responses` partitioned by request type, since the partner has a separate
    endpoint for each type, and quarantines unmatched replies. Returns the responses.
    """
    requests = read_table(
        spark, source, "privacy_messages", LandingRange(end=landed.end)
    ).where("kind = 'request'")
    with Warehouse(spark, target).run("privacy_response_export") as run:
        replies = read_table(spark, source, "privacy_messages", landed).where(
            "kind = 'reply'"
        )
        replies = run.unseen(replies, "message_id").distinct()
        validated_replies = materialize(
            match_replies_to_requests(
                replies, semi_join(requests, replies, _SUBJECT_KEY).distinct()
            )
        )
        run.quarantine(validated_replies)
        responses = filter_accepted(validated_replies).select(
            "message_id",
            "request_id",
            *_SUBJECT_KEY,
            when(col("completed"), "1").otherwise("0").alias("response"),
            concat(format_iso_timestamp("landed_at"), lit("Z")).alias(
                "record_timestamp"
            ),
        )
        run.publish(RESPONSES, responses)
    return responses
