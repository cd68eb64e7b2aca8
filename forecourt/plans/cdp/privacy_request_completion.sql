-- Each privacy request as its last reply left it.
WITH messages AS (
    SELECT
        *,
        last_value(CASE WHEN kind = 'request' AND ext_consumer_id <> '' THEN message_id END IGNORE NULLS) OVER (
            PARTITION BY dealer_code, ext_consumer_id, request_type ORDER BY landed_at, message_id
        ) AS request_id
    FROM (SELECT DISTINCT * FROM privacy_messages)
), answers AS (
    SELECT
        request_id AS message_id,
        count(*) AS replies,
        max(struct_pack(landed_at, message_id, completed)) AS last_reply
    FROM messages
    WHERE kind = 'reply'
    GROUP BY request_id
)
SELECT
    message_id,
    coalesce(replies, 0) AS replies,
    last_reply.message_id AS last_reply_id,
    last_reply.completed IS TRUE AS complete,
    CASE WHEN complete THEN timezone('UTC', last_reply.landed_at) END AS completed_at
FROM messages LEFT JOIN answers USING (message_id)
WHERE kind = 'request'
