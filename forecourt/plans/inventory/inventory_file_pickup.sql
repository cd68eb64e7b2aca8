-- The newest stock file and link file of each dealer that every hourly run sees.
WITH links AS (
    SELECT * FROM dealer_links
    WHERE domain = 'inventory' AND (is_active OR active_sales OR active_chat)
    QUALIFY link_id = min(link_id) OVER (PARTITION BY dealer_code)
), files AS (
    SELECT
        file_id,
        timezone('UTC', landed_at) AS seen_at,
        lower(string_split(path, '/')[-1]) AS name,
        CASE WHEN contains(name, '_inventory_') THEN '_inventory_' WHEN contains(name, '_vdp') THEN '_vdp' END AS mark,
        string_split(name, mark)[1] AS dealer_code
    FROM landed_files
    WHERE feed = 'drop_listing' AND ends_with(name, '.csv') AND mark IS NOT NULL
), sightings AS (
    SELECT *, date_trunc('hour', seen_at) + to_hours(unnest([0, 1, 2])) AS run_at FROM files
)
SELECT
    run_at,
    dealer_code,
    last(file_id ORDER BY seen_at, file_id) FILTER (mark = '_inventory_') AS stock_file_id,
    last(file_id ORDER BY seen_at, file_id) FILTER (mark = '_vdp') AS link_file_id,
    count(*) AS files_seen
FROM sightings JOIN links USING (dealer_code)
WHERE seen_at BETWEEN run_at - INTERVAL 65 MINUTE AND run_at
GROUP BY ALL
