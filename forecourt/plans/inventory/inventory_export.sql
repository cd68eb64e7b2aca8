-- The vehicles on each active dealer's newest stock list.
WITH links AS (
    SELECT * FROM dealer_links
    WHERE domain = 'inventory' AND (is_active OR active_sales OR active_chat)
    QUALIFY link_id = min(link_id) OVER (PARTITION BY dealer_code)
), newest_lists AS (
    SELECT * FROM inventory_rows
    QUALIFY rank() OVER (PARTITION BY dealer_code ORDER BY feed_at DESC, landed_at) = 1
), stock AS (
    SELECT *, coalesce(nullif(advertised_price, ''), drive_away_price) AS price
    FROM newest_lists
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY dealer_code, coalesce(vin, ''), coalesce(model, ''), coalesce(stock_no, ''), coalesce(odometer, '')
    )
)
SELECT
    row_id, dealer_code, vin, stock_no, make, model,
    CASE if(stock_condition = 'Demo', 'used', lower(trim(stock_condition, E' \t\r\n')))
        WHEN 'new' THEN 'N' WHEN 'used' THEN 'U'
    END AS is_new,
    TRY_CAST(regexp_extract(price, '^\s*(-?\d+(\.\d+)?)\s*$', 1) AS DOUBLE) AS list_price,
    nullif(string_split(photo_urls, ',')[1], '') AS photo_url,
    nullif(regexp_extract(spec_codes, '(?s)\|(.*)', 1), '') AS option_description,
    CASE WHEN lower(certified) = 'true' THEN 'C' END AS factory_certified
FROM stock JOIN links USING (dealer_code)
