-- Each readable activity with its dealer's CRM partner, brand override and local due time.
WITH links AS (
    SELECT * FROM dealer_links
    WHERE domain = 'crm' AND (is_active OR active_sales OR active_chat)
    QUALIFY link_id = min(link_id) OVER (PARTITION BY dealer_code)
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
)
SELECT
    message_id,
    link_id,
    partner,
    nullif(TRY_CAST(metadata AS JSON) ->> '$.oem_partner.name', '') AS override_partner,
    crm_lead_id,
    activity_type,
    strftime(timezone(zones.name, due_at), '%Y-%m-%dT%H:%M:%S') AS due_local
FROM activities
JOIN links USING (dealer_code)
LEFT JOIN pg_timezone_names() AS zones ON zones.name = coalesce(nullif(time_zone, ''), 'UTC')
WHERE doc IS NOT NULL
