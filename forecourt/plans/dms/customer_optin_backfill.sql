-- Each repair-order customer's consent flags after their first look-up.
WITH links AS (
    SELECT * FROM dealer_links WHERE domain = 'dms' AND (is_active OR active_sales OR active_chat)
), files AS (
    SELECT *, from_json(
        TRY_CAST(body AS JSON),
        '{"customerNo": "VARCHAR", "results": [{"communicationPreferences": "JSON"}]}'
    ) AS doc
    FROM landed_files
    WHERE feed = 'customer_prefs' AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), lookups AS (
    SELECT
        dealer_code,
        file_id,
        doc.customerNo AS customer_no,
        CASE WHEN len(doc.results) > 0 THEN coalesce(doc.results[1].communicationPreferences, '{}') END AS choices
    FROM files
    QUALIFY row_number() OVER (PARTITION BY dealer_code, customer_no ORDER BY landed_at, file_id) = 1
)
SELECT
    link_id,
    customer_no,
    if(choices IS NULL, true, (choices ->> '$.email.serviceUpdates') IS NOT DISTINCT FROM 'true') AS email_optin,
    if(choices IS NULL, NULL, (choices ->> '$.call.serviceUpdates') IS NOT DISTINCT FROM 'true') AS phone_optin,
    if(choices IS NULL, NULL, (choices ->> '$.postalMail.serviceUpdates') IS NOT DISTINCT FROM 'true') AS mail_optin,
    if(choices IS NULL, true, (choices ->> '$.text.serviceUpdates') IS NOT DISTINCT FROM 'true') AS sms_optin,
    file_id IS NOT NULL AS optin_updated,
    file_id AS source_file_id
FROM (SELECT DISTINCT dealer_code, customer_no FROM ro_lines WHERE customer_no <> '')
JOIN links USING (dealer_code)
LEFT JOIN lookups USING (dealer_code, customer_no)
