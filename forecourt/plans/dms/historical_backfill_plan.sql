-- A pull per day of the past seven years for each dealer whose import is enabled.
WITH links AS (
    SELECT * FROM dealer_links WHERE domain = 'dms' AND (is_active OR active_sales OR active_chat)
), calendar AS (
    SELECT dealer_code, unnest(generate_series(1, 2555))::INTEGER AS days_back
    FROM (
        SELECT DISTINCT dealer_code FROM links
        WHERE (TRY_CAST(metadata AS JSON) ->> '$.historical_pull.status') = 'ENABLED'
    )
), landed AS (
    SELECT DISTINCT
        dealer_code,
        DATE '2025-04-01' - TRY_CAST(array_to_string(string_split(path, '/')[4:6], '-') AS DATE) AS days_back,
        true AS done
    FROM landed_files
    WHERE feed = 'ro_bundle' AND body <> ''
)
SELECT
    dealer_code,
    DATE '2025-04-01' - calendar.days_back AS pull_date,
    calendar.days_back,
    done IS NOT NULL AS done,
    calendar.days_back = 2555 AS finishes
FROM calendar LEFT JOIN landed USING (dealer_code, days_back)
