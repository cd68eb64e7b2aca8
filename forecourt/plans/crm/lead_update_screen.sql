-- Whether each later message about a lead can be applied.
WITH links AS (
    SELECT * FROM dealer_links
    WHERE domain = 'crm' AND (is_active OR active_sales OR active_chat)
    QUALIFY link_id = min(link_id) OVER (PARTITION BY dealer_code)
), leads AS (
    SELECT * FROM lead_records
    WHERE crm_lead_id <> ''
    QUALIFY row_number() OVER (PARTITION BY dealer_code, crm_lead_id ORDER BY landed_at, message_id) = 1
), changes AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS doc
    FROM (SELECT DISTINCT * FROM lead_changes)
), ignored AS (
    SELECT DISTINCT dealer_code, crm_lead_id, true AS is_ignored
    FROM lead_records
    WHERE crm_lead_id <> '' AND origin IS DISTINCT FROM 'Internet'
)
SELECT
    changes.message_id,
    CASE
        WHEN link_id IS NULL THEN 'no_dealer'
        WHEN doc IS NULL THEN 'unreadable'
        WHEN is_ignored THEN 'ignored'
        WHEN leads.message_id IS NULL THEN 'unknown'
        WHEN leads.landed_at > changes.landed_at THEN 'early'
        ELSE 'ready'
    END AS outcome,
    CASE WHEN outcome IN ('early', 'ready') THEN leads.message_id END AS lead_message_id
FROM changes
LEFT JOIN links USING (dealer_code)
LEFT JOIN leads USING (dealer_code, crm_lead_id)
LEFT JOIN ignored USING (dealer_code, crm_lead_id)
