-- Totals and close dates before and after February's versions are applied a second time.
WITH links AS (
    SELECT * FROM dealer_links WHERE domain = 'dms' AND (is_active OR active_sales OR active_chat)
), versions AS (
    SELECT
        * EXCLUDE (open_date, close_date),
        (landed_at, file_id) AS arrival,
        TRY_CAST(regexp_extract(open_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS open_date,
        TRY_CAST(regexp_extract(close_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS close_date,
        if(ro_total = '', 0, TRY_CAST(regexp_extract(ro_total, '^\s*(-?\d+(\.\d+)?)\s*$', 1) AS DOUBLE)) AS total_amount
    FROM ro_lines
    WHERE ro_no <> ''
    QUALIFY row_number() OVER (PARTITION BY file_id, dealer_code, ro_no ORDER BY line_no) = 1
), marked AS (
    SELECT *, date_trunc('month', timezone('UTC', landed_at)) = DATE '2025-02-01' AS replayed FROM versions
)
SELECT
    link_id,
    ro_no,
    last(total_amount ORDER BY arrival) FILTER (total_amount IS NOT NULL) AS total_before,
    last(total_amount ORDER BY replayed, arrival) FILTER (total_amount IS NOT NULL) AS total_after,
    last(close_date ORDER BY arrival) FILTER (close_date IS NOT NULL) AS close_before,
    last(close_date ORDER BY replayed, arrival) FILTER (close_date IS NOT NULL) AS close_after,
    total_before IS DISTINCT FROM total_after OR close_before IS DISTINCT FROM close_after AS changed
FROM marked JOIN links USING (dealer_code)
GROUP BY link_id, ro_no
HAVING bool_or(replayed)
