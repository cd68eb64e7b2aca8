-- What each stock list added, updated and retired, or why it was skipped.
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
), lists AS (
    SELECT
        dealer_code, feed_at, landed_at, outcome,
        list(DISTINCT [coalesce(part, '') FOR part IN [vin, model, stock_no, odometer]]) AS vehicles
    FROM inventory_rows JOIN snapshots USING (dealer_code, feed_at, landed_at)
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        coalesce(flatten(list(vehicles) OVER earlier), []) AS seen,
        coalesce(last_value(vehicles) OVER earlier, []) AS previous
    FROM lists
    WINDOW earlier AS (
        PARTITION BY dealer_code, outcome ORDER BY feed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    dealer_code,
    timezone('UTC', feed_at) AS feed_at,
    timezone('UTC', landed_at) AS landed_at,
    outcome,
    len(vehicles) AS listed,
    if(outcome = 'applied', len([v FOR v IN vehicles IF NOT list_contains(seen, v)]), 0) AS inserted,
    if(outcome = 'applied', len([v FOR v IN vehicles IF list_contains(seen, v)]), 0) AS updated,
    if(outcome = 'applied', len([v FOR v IN previous IF NOT list_contains(vehicles, v)]), 0) AS retired
FROM compared
