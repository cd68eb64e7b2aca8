-- The notification about each lead of a linked dealer.
WITH links AS (
    SELECT * FROM dealer_links
    WHERE domain = 'crm' AND (is_active OR active_sales OR active_chat)
    QUALIFY link_id = min(link_id) OVER (PARTITION BY dealer_code)
), leads AS (
    SELECT * FROM lead_records
    WHERE crm_lead_id <> ''
    QUALIFY row_number() OVER (PARTITION BY dealer_code, crm_lead_id ORDER BY landed_at, message_id) = 1
)
SELECT
    message_id,
    dealer_id,
    strftime(timezone('UTC', landed_at), '%Y-%m-%dT%H:%M:%S') AS notified_at,
    coalesce(lead_status, '') AS lead_status,
    coalesce(origin, '') AS lead_type,
    coalesce(first_name, '') AS first_name,
    coalesce(last_name, '') AS last_name,
    {
        'lead_id': crm_lead_id,
        'phones': [{'phone_type': 'Cell', 'phone_number': coalesce(phone, '')}],
        'emails': [coalesce(email, '')]
    } AS lead_info,
    {
        'vin': coalesce(vehicles[1].vin, ''),
        'model_year': coalesce(vehicles[1].model_year, ''),
        'make': coalesce(vehicles[1].make, ''),
        'model': coalesce(vehicles[1].model, '')
    } AS vehicle_info
FROM leads JOIN links USING (dealer_code)
