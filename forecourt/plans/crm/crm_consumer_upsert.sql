-- One consumer per link and CRM id, with the latest value that any of their leads supplied.
WITH links AS (
    SELECT * FROM dealer_links
    WHERE domain = 'crm' AND (is_active OR active_sales OR active_chat)
    QUALIFY link_id = min(link_id) OVER (PARTITION BY dealer_code)
), messages AS (
    SELECT DISTINCT *, (landed_at, message_id) AS arrival FROM lead_records WHERE email <> '' OR phone <> ''
)
SELECT
    first(message_id ORDER BY arrival) AS first_message_id,
    link_id,
    nullif(crm_consumer_id, '') AS crm_consumer_id,
    count(*) AS messages,
    last(first_name ORDER BY arrival) FILTER (first_name <> '') AS first_name,
    last(last_name ORDER BY arrival) FILTER (last_name <> '') AS last_name,
    last(email ORDER BY arrival) FILTER (email <> '') AS email,
    last(phone ORDER BY arrival) FILTER (phone <> '') AS phone,
    last(city ORDER BY arrival) FILTER (city <> '') AS city,
    last(postal_code ORDER BY arrival) FILTER (postal_code <> '') AS postal_code,
    coalesce(last(email_optin ORDER BY arrival), true) AS email_optin,
    coalesce(last(sms_optin ORDER BY arrival), true) AS sms_optin
FROM messages JOIN links USING (dealer_code)
GROUP BY link_id, messages.crm_consumer_id, if(messages.crm_consumer_id <> '', NULL, message_id)
