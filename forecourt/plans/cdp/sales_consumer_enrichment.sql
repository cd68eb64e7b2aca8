-- The real CRM vendor of the sales consumers that carry the placeholder.
WITH links AS (
    SELECT * FROM dealer_links
    WHERE domain = 'crm' AND (is_active OR active_sales OR active_chat)
    QUALIFY link_id = min(link_id) OVER (PARTITION BY dealer_code)
), leads AS (
    SELECT * FROM lead_records
    WHERE crm_lead_id <> ''
    QUALIFY row_number() OVER (PARTITION BY dealer_code, crm_lead_id ORDER BY landed_at, message_id) = 1
)
SELECT DISTINCT
    file_id,
    line_no,
    CASE
        WHEN lower(vendor_name) IS DISTINCT FROM 'unified_crm_layer' THEN 'untouched'
        WHEN message_id IS NOT NULL AND link_id IS NOT NULL THEN 'found'
        ELSE 'not_found'
    END AS outcome,
    CASE
        WHEN outcome = 'untouched' THEN vendor_name
        WHEN outcome = 'not_found' THEN ''
        WHEN partner IN ('ibis', 'ibis_mail') THEN 'IBIS'
        WHEN partner = 'heron' THEN 'HERON'
        ELSE partner
    END AS vendor_name,
    if(outcome = 'not_found', '', crm_lead_id) AS crm_lead_id
FROM consumer_rows LEFT JOIN links USING (dealer_code) LEFT JOIN leads USING (dealer_code, crm_lead_id)
WHERE product = 'sales'
