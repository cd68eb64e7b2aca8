-- Every CRM lead id with its lead, team and activities, unless it is unknown or ambiguous.
WITH leads AS (
    SELECT * FROM lead_records
    WHERE crm_lead_id <> ''
    QUALIFY row_number() OVER (PARTITION BY dealer_code, crm_lead_id ORDER BY landed_at, message_id) = 1
), changes AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS doc
    FROM (SELECT DISTINCT * FROM lead_changes)
), mentions AS (
    SELECT dealer_code, crm_lead_id, message_id, nullif(crm_consumer_id, '') AS consumer FROM lead_records
    UNION ALL
    SELECT dealer_code, crm_lead_id, NULL, NULL FROM changes
), outcomes AS (
    SELECT
        dealer_code,
        crm_lead_id,
        CASE
            WHEN count(message_id) = 0 THEN 'not_found'
            WHEN count(DISTINCT consumer) > 1 THEN 'ambiguous'
            ELSE 'found'
        END AS outcome
    FROM mentions
    WHERE crm_lead_id <> ''
    GROUP BY ALL
), activities AS (
    SELECT dealer_code, crm_lead_id, list(doc ->> '$.activity_ref' ORDER BY landed_at DESC, message_id DESC) AS refs
    FROM changes
    WHERE kind = 'activity' AND (doc ->> '$.activity_ref') <> ''
    GROUP BY ALL
), details AS (
    SELECT
        dealer_code, crm_lead_id, 'found' AS outcome, message_id, lead_status,
        coalesce(
            [s.salesperson_id FOR s IN salespersons IF s.salesperson_id <> '' AND s.is_primary IS NOT TRUE]
            || [s.salesperson_id FOR s IN salespersons IF s.salesperson_id <> '' AND s.is_primary],
            []
        ) AS salesperson_ids,
        coalesce(refs, []) AS activity_refs
    FROM leads LEFT JOIN activities USING (dealer_code, crm_lead_id)
)
SELECT * FROM outcomes LEFT JOIN details USING (dealer_code, crm_lead_id, outcome)
