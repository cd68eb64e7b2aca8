-- Each active dealer's marketplace vehicles as their latest event has them.
WITH links AS (
    SELECT * FROM dealer_links
    WHERE domain = 'inventory' AND (is_active OR active_sales OR active_chat)
    QUALIFY link_id = min(link_id) OVER (PARTITION BY dealer_code)
), files AS (
    SELECT *, from_json(
        TRY_CAST(body AS JSON),
        '{"SaleStatus": "VARCHAR", "Seller": {"Identifier": "VARCHAR"}, "Certifications": ["VARCHAR"],
          "Identification": [{"Type": "VARCHAR", "Value": "VARCHAR"}],
          "PriceList": [{"Type": "VARCHAR", "Amount": "DOUBLE"}], "OdometerReadings": [{"Value": "DOUBLE"}],
          "Colours": [{"Location": "VARCHAR", "Name": "VARCHAR"}],
          "Specification": {"ReleaseDate": {"Year": "INTEGER"}}}'
    ) AS doc
    FROM landed_files
    WHERE feed = 'listing_event' AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), listings AS (
    SELECT *, [i.Value FOR i IN doc.Identification IF i.Type = 'VIN'][1] AS vin FROM files
)
SELECT
    link_id,
    vin,
    file_id,
    count(*) OVER (PARTITION BY link_id, vin) AS events,
    [i.Value FOR i IN doc.Identification IF i.Type = 'StockNumber'][1] AS stock_no,
    [p.Amount FOR p IN doc.PriceList IF p.Type = 'DAP'][1] AS list_price,
    [p.Amount FOR p IN doc.PriceList IF p.Type = 'EGC'][1] AS special_price,
    [c.Name FOR c IN doc.Colours IF c.Location = 'Exterior'][1] AS exterior_colour,
    doc.OdometerReadings[-1].Value AS mileage,
    doc.Specification.ReleaseDate.Year AS model_year,
    (doc.SaleStatus = 'For Sale') IS TRUE AS on_lot,
    (len(doc.Certifications) > 0) IS TRUE AS certified
FROM listings JOIN links ON links.dealer_code = doc.Seller.Identifier
WHERE vin <> ''
QUALIFY row_number() OVER (PARTITION BY link_id, vin ORDER BY landed_at DESC, file_id DESC) = 1
