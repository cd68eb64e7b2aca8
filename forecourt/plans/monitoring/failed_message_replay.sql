-- The queue messages in the events of failed executions, once each.
WITH lines AS (
    SELECT
        *,
        regexp_extract(message, '(?s)^([^\t]*)\t[^\t]*\t([^\t]*)\t(.*)', ['level', 'execution_id', 'text']) AS line
    FROM service_logs
), executions AS (
    SELECT
        log_group,
        line.execution_id,
        min(struct_pack(logged_at, log_id, doc := line.text[8:])) FILTER (starts_with(line.text, 'Event: ')) AS event
    FROM lines
    WHERE line.execution_id <> ''
    GROUP BY ALL
    HAVING bool_or(line.level = '[ERROR]')
), parsed AS (
    SELECT
        *,
        from_json(TRY_CAST(event.doc AS JSON), '{"Records": [{"messageId": "VARCHAR", "body": "VARCHAR"}]}') AS content
    FROM executions
), records AS (
    SELECT *, unnest(content.Records) AS record, generate_subscripts(content.Records, 1) AS place FROM parsed
)
SELECT
    log_group,
    record.messageId AS queue_message_id,
    last(execution_id ORDER BY event, place) AS execution_id,
    last(record.body ORDER BY event, place) AS body,
    count(DISTINCT execution_id) AS failures
FROM records
WHERE record.messageId <> ''
GROUP BY log_group, queue_message_id
