-- Each consumer's contact details after the partial updates to any of their leads.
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
), consumers AS (
    SELECT * FROM lead_records
    WHERE crm_consumer_id <> ''
    QUALIFY row_number() OVER (PARTITION BY dealer_code, crm_consumer_id ORDER BY landed_at, message_id) = 1
), patches AS (
    SELECT dealer_code, crm_consumer_id, doc, (changes.landed_at, changes.message_id) AS arrival
    FROM changes JOIN leads USING (dealer_code, crm_lead_id) JOIN links USING (dealer_code)
    WHERE kind = 'consumer' AND changes.landed_at >= leads.landed_at
)
SELECT
    dealer_code,
    crm_consumer_id,
    if(
        bool_or(json_exists(doc, '$.last_name')),
        (last(doc ->> '$.last_name' ORDER BY arrival) FILTER (json_exists(doc, '$.last_name'))),
        any_value(last_name)
    ) AS last_name,
    if(
        bool_or(json_exists(doc, '$.email')),
        (last(doc ->> '$.email' ORDER BY arrival) FILTER (json_exists(doc, '$.email'))),
        any_value(email)
    ) AS email,
    if(
        bool_or(json_exists(doc, '$.phone')),
        (last(doc ->> '$.phone' ORDER BY arrival) FILTER (json_exists(doc, '$.phone'))),
        any_value(phone)
    ) AS phone,
    if(
        bool_or(json_exists(doc, '$.sms_optin')),
        (last(doc ->> '$.sms_optin' ORDER BY arrival) FILTER (json_exists(doc, '$.sms_optin')))::BOOLEAN,
        any_value(sms_optin)
    ) AS sms_optin,
    count(doc) AS patches
FROM consumers LEFT JOIN patches USING (dealer_code, crm_consumer_id)
GROUP BY dealer_code, crm_consumer_id
