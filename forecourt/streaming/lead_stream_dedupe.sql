-- Each consumer's first message, and from every passed one the next that is five minutes younger.
WITH RECURSIVE firsts AS (
    SELECT message_id, dealer_code, crm_consumer_id, crm_lead_id, timezone('UTC', landed_at) AS landed_at
    FROM lead_records
    WHERE crm_consumer_id <> ''
    QUALIFY row_number() OVER (PARTITION BY crm_consumer_id, landed_at ORDER BY message_id) = 1
), passes AS (
    SELECT crm_consumer_id, min(landed_at) AS landed_at FROM firsts GROUP BY ALL
    UNION ALL
    SELECT crm_consumer_id, min(firsts.landed_at)
    FROM passes JOIN firsts USING (crm_consumer_id)
    WHERE firsts.landed_at >= passes.landed_at + INTERVAL 300 SECOND
    GROUP BY ALL
)
SELECT * FROM firsts SEMI JOIN passes USING (crm_consumer_id, landed_at)
