-- Marketplace enquiries of reachable people as leads.
WITH files AS (
    SELECT *, from_json(
        TRY_CAST(body AS JSON),
        '{"Identifier": "VARCHAR", "CreatedUtc": "VARCHAR",
          "Item": {"ListingType": "VARCHAR", "PriceList": [{"Amount": "DOUBLE"}],
                   "Identification": [{"Type": "VARCHAR", "Value": "VARCHAR"}]},
          "Prospect": {"Name": "VARCHAR", "Email": "VARCHAR",
                       "PhoneNumbers": [{"Type": "VARCHAR", "Number": "VARCHAR"}]}}'
    ) AS doc
    FROM landed_files
    WHERE feed = 'market_lead' AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), enquiries AS (
    SELECT
        *,
        regexp_extract(doc.CreatedUtc, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:?\d\d)?$') AS created,
        regexp_extract_all(doc.Prospect.Name, '\S+') AS names,
        nullif(doc.Prospect.Email, '') AS email,
        coalesce(
            nullif([p.Number FOR p IN doc.Prospect.PhoneNumbers IF p.Type = 'Home'][1], ''),
            nullif([p.Number FOR p IN doc.Prospect.PhoneNumbers IF p.Type = 'Mobile'][1], '')
        ) AS phone
    FROM files
)
SELECT
    file_id,
    nullif(doc.Identifier, '') AS crm_lead_id,
    timezone('UTC', TRY_CAST(created || if(length(created) = 19, 'Z', '') AS TIMESTAMPTZ)) AS lead_ts,
    if(len(names) = 2, names[1], nullif(doc.Prospect.Name, '')) AS first_name,
    if(len(names) = 2, names[2], NULL) AS last_name,
    email,
    phone,
    nullif([i.Value FOR i IN doc.Item.Identification IF i.Type = 'StockNumber'][1], '') AS stock_no,
    CASE doc.Item.ListingType
        WHEN 'New' THEN 'New' WHEN 'Showroom' THEN 'New' WHEN 'Used' THEN 'Used'
    END AS vehicle_condition,
    nullif(doc.Item.PriceList[-1].Amount, 0) AS price
FROM enquiries
WHERE email IS NOT NULL OR phone IS NOT NULL
