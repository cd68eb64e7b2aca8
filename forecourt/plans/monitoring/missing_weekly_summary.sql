-- The dealers without a score summary in the week before each check.
WITH links AS (
    SELECT * FROM dealer_links WHERE domain = 'cdp' AND (is_active OR active_sales OR active_chat)
), checks AS (
    SELECT *, unnest(generate_series(DATE '2025-02-11', DATE '2025-04-01', INTERVAL 7 DAY))::DATE AS check_date
    FROM links
), files AS (
    SELECT dealer_code, TRY_CAST(array_to_string(string_split(path, '/')[4:6], '-') AS DATE) AS filed
    FROM landed_files
    WHERE feed = 'score_summary'
)
SELECT check_date, link_id, dealer_code, max(filed) FILTER (filed < check_date) AS last_file_date
FROM checks LEFT JOIN files USING (dealer_code)
GROUP BY ALL
HAVING count(*) FILTER (filed BETWEEN check_date - 7 AND check_date - 1) = 0
