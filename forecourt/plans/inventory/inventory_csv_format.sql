-- Stock-list rows with typed values.
SELECT
    row_id,
    dealer_code,
    timezone('UTC', feed_at) AS received_at,
    nullif(trim(vin, E' \t\r\n'), '') AS vin,
    nullif(trim(stock_no, E' \t\r\n'), '') AS stock_no,
    nullif(trim(colour, E' \t\r\n'), '') AS colour,
    CASE if(stock_condition = 'Demo', 'used', lower(trim(stock_condition, E' \t\r\n')))
        WHEN 'new' THEN 'N' WHEN 'used' THEN 'U' ELSE ''
    END AS new_or_used,
    TRY_CAST(regexp_extract(model_year, '^\s*(-?\d+)\s*$', 1) AS INTEGER) AS model_year,
    TRY_CAST(regexp_extract(odometer, '^\s*(-?\d+)\s*$', 1) AS INTEGER) AS mileage,
    TRY_CAST(regexp_extract(price, '^\s*(-?\d+(\.\d+)?)\s*$', 1) AS DOUBLE) AS list_price,
    nullif(trim(string_split(photo_urls, ',')[1], E' \t\r\n'), '') AS photo_url,
    nullif(string_split(spec_codes, '|')[2:], []) AS options,
    true AS on_lot,
    'AU' AS region
FROM (SELECT *, coalesce(nullif(advertised_price, ''), drive_away_price) AS price FROM inventory_rows)
