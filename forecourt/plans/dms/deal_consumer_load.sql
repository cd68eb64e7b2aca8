-- The private buyers and co-buyers of all deals, numbered without gaps.
WITH links AS (
    SELECT * FROM dealer_links WHERE domain = 'dms' AND (is_active OR active_sales OR active_chat)
), people AS (
    SELECT *, 'buyer' AS party, list_filter(customers, lambda c: c.party_role = 'BUYER')[1] AS person FROM deal_records
    UNION
    SELECT *, 'cobuyer', list_filter(customers, lambda c: c.party_role IN ('COBUYER', 'CO_BUYER'))[1] FROM deal_records
)
SELECT
    file_id, record_no, link_id, party,
    row_number() OVER (ORDER BY landed_at, file_id, link_id, party, record_no) AS consumer_id,
    person.customer_no,
    person.last_name,
    person.emails[1] AS email,
    [p.phone_no FOR p IN person.phones IF upper(p.phone_type) = 'MOBILE' AND p.phone_no <> ''][-1] AS cell_phone,
    [p.phone_no FOR p IN person.phones IF upper(p.phone_type) = 'HOME' AND p.phone_no <> ''][-1] AS home_phone,
    (upper(person.email_marketing) = 'YES') IS TRUE AS email_optin,
    (upper(person.sms_marketing) = 'YES') IS TRUE AS sms_optin
FROM people JOIN links USING (dealer_code)
WHERE person IS NOT NULL AND upper(person.customer_type) IS DISTINCT FROM 'BUSINESS'
