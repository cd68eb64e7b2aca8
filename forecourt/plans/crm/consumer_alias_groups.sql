-- The groups of CRM ids that merges connect within a dealer.
WITH RECURSIVE messages AS (
    SELECT * FROM lead_records WHERE crm_consumer_id <> ''
), merges AS (
    SELECT dealer_code, crm_consumer_id AS a, unnest(list_append(merged_ids, crm_consumer_id)) AS b FROM messages
), edges AS (
    SELECT dealer_code, a, b FROM merges WHERE b <> ''
    UNION
    SELECT dealer_code, b, a FROM merges WHERE b <> ''
), reachable AS (
    SELECT * FROM edges
    UNION
    SELECT reachable.dealer_code, reachable.a, edges.b
    FROM reachable JOIN edges ON edges.dealer_code = reachable.dealer_code AND edges.a = reachable.b
)
SELECT
    reachable.dealer_code,
    a AS consumer_id,
    min(b) AS group_id,
    count(DISTINCT b) AS group_size,
    count(DISTINCT nullif(crm_lead_id, '')) AS group_leads
FROM reachable LEFT JOIN messages ON messages.dealer_code = reachable.dealer_code AND crm_consumer_id = b
GROUP BY ALL
