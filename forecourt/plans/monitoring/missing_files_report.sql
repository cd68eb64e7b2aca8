-- The days for which a dealer-system partner filed no repair orders, or no sales.
WITH expected AS (
    SELECT DISTINCT partner, unnest(['repair_order', 'vehicle_sale']) AS file_type
    FROM dealer_links
    WHERE domain = 'dms'
), calendar AS (
    SELECT *, unnest(generate_series(DATE '2025-02-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS report_date
    FROM expected
), files AS (
    SELECT DISTINCT
        split_part(path, '/', 1) AS partner,
        if(starts_with(feed, 'ro_'), 'repair_order', 'vehicle_sale') AS file_type,
        TRY_CAST(array_to_string(string_split(path, '/')[4:6], '-') AS DATE) AS filed
    FROM landed_files
    WHERE starts_with(feed, 'ro_') OR starts_with(feed, 'sale_')
)
SELECT partner, file_type, report_date, max(filed) FILTER (filed < report_date) AS last_file_date
FROM calendar LEFT JOIN files USING (partner, file_type)
GROUP BY ALL
HAVING count(*) FILTER (filed = report_date) = 0
