-- The subscriptions whose stock file at the product is missing or more than a day old.
WITH links AS (
    SELECT * FROM dealer_links WHERE domain = 'inventory' AND (is_active OR active_sales OR active_chat)
), subscriptions AS (
    SELECT *, json_extract(TRY_CAST(metadata AS JSON), '$.syndications.' || product) AS entry
    FROM (SELECT *, unnest(json_keys(TRY_CAST(metadata AS JSON), '$.syndications')) AS product FROM links)
    WHERE (entry ->> '$.active') = 'true'
), seen AS (
    SELECT dealer_code, split_part(path, '/', 1) AS product, timezone('UTC', max(landed_at)) AS last_seen_at
    FROM landed_files
    WHERE feed = 'export_listing' AND landed_at <= TIMESTAMPTZ '2025-04-01 00:00:00Z'
    GROUP BY ALL
)
SELECT link_id, product, dealer_name, if(last_seen_at IS NULL, 'missing', 'stale') AS problem, last_seen_at
FROM subscriptions LEFT JOIN seen USING (dealer_code, product)
WHERE last_seen_at IS NULL OR last_seen_at < TIMESTAMP '2025-03-31'
