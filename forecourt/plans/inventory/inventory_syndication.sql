-- Each dealer's current stock, once per product that it subscribes to.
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
), subscriptions AS (
    SELECT *, json_extract(TRY_CAST(metadata AS JSON), '$.syndications.' || product) AS entry
    FROM (SELECT *, unnest(json_keys(TRY_CAST(metadata AS JSON), '$.syndications')) AS product FROM links)
    WHERE (entry ->> '$.active') = 'true'
)
SELECT
    product,
    row_id,
    if(product = 'chat', dealer_code, entry ->> '$.dealer_id') AS export_dealer_id,
    if(product = 'sales' AND coalesce(vin, '') = '' AND stock_no <> '', stock_no, vin) AS vin,
    stock_no,
    TRY_CAST(regexp_extract(price, '^\s*(-?\d+(\.\d+)?)\s*$', 1) AS DOUBLE) AS list_price
FROM stock JOIN subscriptions USING (dealer_code)
WHERE product IN ('merch', 'sales', 'chat')
