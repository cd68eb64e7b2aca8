-- The pages of each dealer's vehicles that have left the lot.
WITH links AS (
    SELECT * FROM dealer_links
    WHERE domain = 'inventory' AND (is_active OR active_sales OR active_chat)
    QUALIFY link_id = min(link_id) OVER (PARTITION BY dealer_code)
), snapshots AS (
    SELECT
        dealer_code, feed_at, landed_at, link_id,
        CASE
            WHEN link_id IS NULL THEN 'no_dealer'
            WHEN feed_at <= max(feed_at) OVER earlier THEN 'stale'
            ELSE 'applied'
        END AS outcome
    FROM (SELECT DISTINCT dealer_code, feed_at, landed_at FROM inventory_rows) LEFT JOIN links USING (dealer_code)
    WINDOW earlier AS (
        PARTITION BY dealer_code ORDER BY landed_at, feed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), applied AS (
    SELECT
        link_id, row_id, model_year,
        coalesce(COLUMNS('^(vin|model|stock_no|odometer)$'), ''),
        timezone('UTC', feed_at) AS feed_at,
        coalesce(nullif(advertised_price, ''), drive_away_price) AS price,
        feed_at = max(feed_at) OVER (PARTITION BY link_id) AS on_lot
    FROM inventory_rows JOIN snapshots USING (dealer_code, feed_at, landed_at)
    WHERE outcome = 'applied'
), vehicles AS (
    SELECT
        link_id, vin, model, stock_no, odometer, row_id, feed_at,
        min(feed_at) OVER vehicle AS first_feed_at,
        TRY_CAST(regexp_extract(price, '^\s*(-?\d+(\.\d+)?)\s*$', 1) AS DOUBLE) AS list_price,
        TRY_CAST(regexp_extract(model_year, '^\s*(-?\d+)\s*$', 1) AS INTEGER) AS model_year,
        on_lot
    FROM applied
    WINDOW vehicle AS (PARTITION BY link_id, vin, model, stock_no, odometer)
    QUALIFY (feed_at, row_id) = max((feed_at, row_id)) OVER vehicle
)
SELECT
    row_id,
    link_id,
    ((row_number() OVER (PARTITION BY link_id ORDER BY first_feed_at, row_id) - 1) // 20 + 1)::INTEGER AS page,
    count(*) OVER (PARTITION BY link_id) AS total_records,
    ceil(count(*) OVER (PARTITION BY link_id) / 20)::INTEGER AS total_pages,
    page < total_pages AS has_next_page,
    vin, stock_no, list_price, feed_at, dealer_name, partner
FROM vehicles JOIN links USING (link_id)
WHERE NOT on_lot
