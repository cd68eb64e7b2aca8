"""Process service logs: recover failed messages and requests, redact credentials and extract alerts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    get,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
    split_part,
    struct,
    substr,
    when,
)

from forecourt.functions.base import let, alias_columns
from forecourt.functions.json_text import literal_to_json, parse_json
from forecourt.functions.text import empty, is_non_empty, strip
from forecourt.functions.times import utc_date
from forecourt.operators.mapping import with_computed
from forecourt.operators.merge import MergePolicy, merge_versions
from forecourt.operators.rules import filter_accepted, filter_rejected, validate_rows
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.tables import read_table
from forecourt.storage.layouts import FolderOutput
from forecourt.storage.scratch import materialize
from forecourt.storage.warehouse import Warehouse

MASK = "******"
# Maps each credential regex to its replacement string.
CREDENTIAL_PATTERNS = {
    r"(?s)(<(wsse:(?:Username|Password))(?:\s[^>]*+)?(?<!/)>).*?(</\2\s*>)": f"$1{MASK}$3",
    r"(?<=Authorization: Basic )\S+": MASK,
}
ALERT_MARK = "[SUPPORT ALERT]"
CONTENT_MARK = "[CONTENT]"

MESSAGE_REPLAYS = FolderOutput("message_replay", ["log_group"], "json")
REQUEST_REPLAYS = FolderOutput("request_replay", ["log_group"], "json")
REDACTED_LOGS = FolderOutput("redacted_logs", ["log_date"])

_QUEUE_EVENT_SCHEMA = "struct<Records:array<struct<messageId:string, body:string>>>"
_API_EVENT_SCHEMA = """struct<
    httpMethod:string, headers:struct<partner_id:string>, requestContext:struct<domainName:string, path:string>,
    body:string>"""


def find_failed_executions(
    logs: DataFrame, parse_event: Callable[[str], Column]
) -> DataFrame:
    """Return one row per execution that logged `errors`, with its parsed event `content` or a rejection `reason`."""
    parts = split("message", "\t", 4)
    lines = with_computed(logs, parts=parts).where(size("parts") == 4)
    level, execution_id, text = (get("parts", index) for index in (0, 2, 3))
    is_error = level == "[ERROR]"
    is_event = text.startswith("Event: ")
    event = struct(
        "logged_at", "log_id", substr(text, lit(len("Event: ") + 1)).alias("text")
    )
    executions = (
        lines.where(is_non_empty(execution_id) & (is_error | is_event))
        .groupBy("log_group", execution_id.alias("execution_id"))
        .agg(
            count_if(is_error).alias("errors"),
            F.min(when(is_event, event)).alias("event"),
        )
    )
    return validate_rows(
        with_computed(
            executions.where("errors > 0"), content=parse_event("event.text")
        ),
        no_event=col("event").isNull(),
        unreadable_event=col("content").isNull(),
    ).select(
        "log_group",
        "execution_id",
        "event.logged_at",
        "event.log_id",
        "errors",
        "content",
        "reason",
    )


def recover_requests(logs: DataFrame) -> DataFrame:
    """Return each failed execution's API request, or a rejection `reason`. The API key is never extracted."""
    executions = find_failed_executions(
        logs,
        lambda text: let(
            literal_to_json(text), lambda t: parse_json(t, _API_EVENT_SCHEMA)
        ),
    )
    method = col("content.httpMethod")
    context = col("content.requestContext")
    request_columns = {
        "method": method,
        "path": context["path"],
        "url": concat(lit("https://"), context["domainName"], context["path"]),
        "partner_id": "content.headers.partner_id",
        "body": "content.body",
    }
    validated = validate_rows(
        executions,
        no_request=empty(method)
        | empty(context["domainName"])
        | empty(context["path"]),
    )
    return validated.select(
        "log_group",
        "execution_id",
        "log_id",
        *alias_columns(request_columns),
        "errors",
        "reason",
    )


def recover_messages(executions: DataFrame) -> DataFrame:
    """Return the deduplicated messages of failed executions, each with its latest body and `failures` count."""
    message_key = ["log_group", "queue_message_id"]
    order_by = ["logged_at", "log_id"]
    messages = (
        filter_accepted(executions)
        .selectExpr(
            "log_group", "execution_id", *order_by, "posexplode(content.Records)"
        )
        .selectExpr("*", "col.messageId AS queue_message_id", "col.body")
        .where(is_non_empty("queue_message_id"))
    )
    attempts = merge_versions(
        messages,
        [*message_key, "execution_id", *order_by],
        ["pos"],
        MergePolicy(latest=["body"]),
    )
    policy = MergePolicy(latest=["execution_id", "body"], total=["failures"])
    return merge_versions(
        attempts.withColumn("failures", lit(1)), message_key, order_by, policy
    )


def redact(logs: DataFrame) -> DataFrame:
    """Mask the credentials in `message`, and count them in `masked`."""
    message, masked_count = col("message"), lit(0)
    for pattern, replacement in CREDENTIAL_PATTERNS.items():
        masked_count += regexp_count(message, lit(pattern))
        message = regexp_replace(message, pattern, replacement)
    may_have_credentials = col("message").contains("<wsse:") | col("message").contains(
        "Authorization: "
    )
    return logs.withColumns(
        {
            "masked": when(may_have_credentials, masked_count).otherwise(0),
            "message": when(may_have_credentials, message).otherwise(col("message")),
        }
    )


def extract_support_alerts(logs: DataFrame) -> DataFrame:
    """Extract support alerts from log lines. An alert is well-formed if it has exactly one content marker."""
    alert = split_part(col("message"), lit(ALERT_MARK), lit(2))
    parts = split("alert", rf"\Q{CONTENT_MARK}\E")
    well_formed = size(parts) == 2
    return (
        logs.where(col("message").contains(ALERT_MARK))
        .withColumn("alert", alert)
        .select(
            "log_id",
            "logged_at",
            concat_ws("/", "log_group", "log_stream").alias("source"),
            well_formed.alias("well_formed"),
            strip(when(well_formed, get(parts, 0)).otherwise(col("alert"))).alias(
                "title"
            ),
            when(well_formed, strip(get(parts, 1))).alias("content"),
        )
    )


def failed_message_replay(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    logged: LandingRange = ALL_TIME,
) -> DataFrame:
    """Recover the queue messages of failed executions from the logs, deduplicated and ready for replay.

    An execution has failed if it logged an error; its messages come from the first event it logged.
    Overwrites `message_replay`, partitioned by log group, and reports executions whose event is missing or
    unreadable.
    """
    logs = logged.select(read_table(spark, source, "service_logs"), "logged_at")
    executions = materialize(
        find_failed_executions(logs, lambda text: parse_json(text, _QUEUE_EVENT_SCHEMA))
    )
    with Warehouse(spark, target).run("failed_message_replay") as run:
        run.report(
            "lost_events",
            filter_rejected(executions).select("log_group", "execution_id", "reason"),
        )
        messages = recover_messages(executions)
        run.publish(MESSAGE_REPLAYS, messages, replace=True)
    return messages


def failed_request_replay(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    logged: LandingRange = ALL_TIME,
    log_group: str | None = None,
) -> DataFrame:
    """Recover the API requests of failed executions from the logs, with their method, URL and body.

    Works like `failed_message_replay` on `api_logs`, whose events are JSON or Python literals. Overwrites
    `request_replay`, partitioned by log group, but does not send the requests. Failed executions without a
    request are reported.
    """
    logs = logged.select(read_table(spark, source, "api_logs"), "logged_at")
    requests = materialize(
        recover_requests(
            logs.where(col("log_group") == log_group) if log_group else logs
        )
    )
    with Warehouse(spark, target).run("failed_request_replay") as run:
        run.report(
            "lost_events",
            filter_rejected(requests).select("log_group", "execution_id", "reason"),
        )
        run.publish(REQUEST_REPLAYS, filter_accepted(requests), replace=True)
    return filter_accepted(requests)


def credential_redaction(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    logged: LandingRange = ALL_TIME,
) -> DataFrame:
    """Write new log lines partitioned by date, with usernames, passwords and authorization headers masked.

    Services log their outgoing requests, including credentials. Writes `redacted_logs`, which can be
    shared, and returns the new lines with the number of masked values.
    """
    logs = logged.select(read_table(spark, source, "service_logs"), "logged_at")
    with Warehouse(spark, target).run("credential_redaction") as run:
        redacted = redact(run.unseen(logs, "log_id", time="logged_at"))
        run.publish(
            REDACTED_LOGS, redacted.withColumn("log_date", utc_date("logged_at"))
        )
    return redacted.select("log_id", "message", "masked")
