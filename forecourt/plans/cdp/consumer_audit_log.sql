-- The columns that each consumer row changed, with their old and new values.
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
), states AS (
    SELECT
        *,
        [
            'first_name', 'last_name', 'email', 'phone', 'email_optin', 'sms_optin',
            'address_1', 'city', 'zip', 'crm_lead_id', 'dms_consumer_id', 'vendor_name'
        ] AS names,
        [
            first_name, last_name, email, phone,
            (last_value(email_optin IGNORE NULLS) OVER so_far)::VARCHAR,
            (last_value(sms_optin IGNORE NULLS) OVER so_far)::VARCHAR,
            address_1, city, zip, crm_lead_id, dms_consumer_id, vendor_name
        ] AS new_state
    FROM accepted
    WINDOW so_far AS (PARTITION BY dealer_code, product, customer_id ORDER BY arrival)
), steps AS (
    SELECT *, lag(new_state) OVER (PARTITION BY dealer_code, product, customer_id ORDER BY arrival) AS old_state
    FROM states
), differences AS (
    SELECT *, [i FOR i IN generate_series(1, len(names)) IF old_state[i] IS DISTINCT FROM new_state[i]] AS changed
    FROM steps
    WHERE old_state IS NOT NULL
)
SELECT
    file_id, line_no, dealer_code, product, customer_id,
    landed_at AS changed_at,
    list_select(names, changed) AS changed_columns,
    list_select(old_state, changed) AS old_values,
    list_select(new_state, changed) AS new_values
FROM differences
WHERE changed <> []
