-- The fate of each activity, and the id that the CRM reported for it.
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
), activities AS (
    SELECT
        *,
        lower(nullif(doc ->> '$.activity_type', '')) AS activity_type,
        regexp_extract(doc ->> '$.due_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:?\d\d)?$') AS due,
        TRY_CAST(due || if(length(due) = 19, 'Z', '') AS TIMESTAMPTZ) AS due_at
    FROM changes
    WHERE kind = 'activity'
), receipts AS (
    SELECT
        dealer_code AS sender,
        nullif(doc ->> '$.activity_ref', '') AS activity_ref,
        last(doc ->> '$.crm_activity_id' ORDER BY landed_at, message_id) AS reported_id
    FROM changes
    WHERE kind = 'receipt'
    GROUP BY ALL
)
SELECT
    activities.message_id,
    CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN activity_type IN ('note', 'appointment', 'phone_call_task', 'outbound_call') IS NOT TRUE
            THEN 'unknown_type'
        WHEN activity_type = 'note' AND coalesce(doc ->> '$.notes', '') = '' THEN 'missing_notes'
        WHEN activity_type IN ('appointment', 'phone_call_task') AND due_at IS NULL THEN 'missing_due'
        WHEN (leads.landed_at <= activities.landed_at) IS NOT TRUE THEN 'unknown_lead'
        WHEN link_id IS NULL THEN 'no_dealer'
        ELSE 'created'
    END AS outcome,
    activity_type,
    timezone('UTC', due_at) AS due_at,
    CASE WHEN outcome = 'created' THEN reported_id END AS crm_activity_id
FROM activities
LEFT JOIN links USING (dealer_code)
LEFT JOIN leads USING (dealer_code, crm_lead_id)
LEFT JOIN receipts ON sender = activities.dealer_code AND activity_ref = (doc ->> '$.activity_ref')
