-- A response for every reply that belongs to a request.
WITH messages AS (
    SELECT
        *,
        last_value(CASE WHEN kind = 'request' AND ext_consumer_id <> '' THEN message_id END IGNORE NULLS) OVER (
            PARTITION BY dealer_code, ext_consumer_id, request_type ORDER BY landed_at, message_id
        ) AS request_id
    FROM (SELECT DISTINCT * FROM privacy_messages)
)
SELECT
    message_id, request_id, dealer_code, ext_consumer_id, request_type,
    if(completed, '1', '0') AS response,
    strftime(timezone('UTC', landed_at), '%Y-%m-%dT%H:%M:%SZ') AS record_timestamp
FROM messages
WHERE kind = 'reply' AND request_id IS NOT NULL
