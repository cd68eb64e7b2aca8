-- Each consumer's latest text values and latest stated consent.
WITH accepted AS (
    SELECT DISTINCT
        file_id, line_no, dealer_code, product, customer_id,
        timezone('UTC', landed_at) AS landed_at,
        (landed_at, file_id, line_no) AS arrival,
        nullif(COLUMNS('^(first_name|last_name|phone|email|address_1|city|zip)$'), ''),
        nullif(COLUMNS('^(crm_lead_id|dms_consumer_id|vendor_name)$'), ''),
        lower(nullif(email_optin, '')) = 'true' AS email_optin,
        lower(nullif(sms_optin, '')) = 'true' AS sms_optin
    FROM consumer_rows
    SEMI JOIN (SELECT * FROM dealer_links WHERE domain = 'cdp') USING (dealer_code, account_id)
    WHERE product IN ('sales', 'service') AND customer_id <> '' AND (phone <> '' OR email <> '')
)
SELECT
    dealer_code, product, customer_id,
    last(first_name ORDER BY arrival) AS first_name,
    last(last_name ORDER BY arrival) AS last_name,
    last(phone ORDER BY arrival) AS phone,
    last(email ORDER BY arrival) AS email,
    last(address_1 ORDER BY arrival) AS address_1,
    last(city ORDER BY arrival) AS city,
    last(zip ORDER BY arrival) AS zip,
    last(crm_lead_id ORDER BY arrival) AS crm_lead_id,
    last(dms_consumer_id ORDER BY arrival) AS dms_consumer_id,
    last(vendor_name ORDER BY arrival) AS vendor_name,
    last(email_optin ORDER BY arrival) FILTER (email_optin IS NOT NULL) AS email_optin,
    last(sms_optin ORDER BY arrival) FILTER (sms_optin IS NOT NULL) AS sms_optin,
    min(landed_at) AS created_at,
    CASE WHEN count(*) > 1 THEN max(landed_at) END AS updated_at
FROM accepted
GROUP BY dealer_code, product, customer_id
