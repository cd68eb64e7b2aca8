-- The pages of one partner's leads of March, newest first, with every VIN mentioned since.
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
), added AS (
    SELECT
        dealer_code,
        crm_lead_id,
        flatten(list(doc ->> '$.vehicles[*].vin' ORDER BY changes.landed_at DESC, changes.message_id DESC)) AS later
    FROM changes JOIN leads USING (dealer_code, crm_lead_id)
    WHERE kind = 'lead' AND changes.landed_at >= leads.landed_at
    GROUP BY ALL
)
SELECT
    dealer_code, crm_lead_id, message_id,
    ((row_number() OVER newest_first - 1) // 20 + 1)::INTEGER AS page,
    count(*) OVER (PARTITION BY dealer_code) AS total_records,
    ceil(count(*) OVER (PARTITION BY dealer_code) / 20)::INTEGER AS total_pages,
    [vin FOR vin IN coalesce(later, []) || [v.vin FOR v IN coalesce(vehicles, [])] IF vin <> ''] AS vins
FROM leads JOIN links USING (dealer_code) LEFT JOIN added USING (dealer_code, crm_lead_id)
WHERE partner = 'heron' AND date_trunc('month', timezone('UTC', landed_at)) = DATE '2025-03-01'
WINDOW newest_first AS (PARTITION BY dealer_code ORDER BY landed_at DESC, message_id DESC)
