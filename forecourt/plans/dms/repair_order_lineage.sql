-- Each order's latest source line, and the file that supplied its stored total.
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
)
SELECT
    link_id,
    ro_no,
    last(file_id ORDER BY arrival) AS source_file_id,
    last(line_no ORDER BY arrival) AS source_line_no,
    timezone('UTC', max(landed_at)) AS source_landed_at,
    last(ro_total ORDER BY arrival) AS source_total,
    last(total_amount ORDER BY arrival) FILTER (total_amount IS NOT NULL) AS stored_total,
    last(file_id ORDER BY arrival) FILTER (total_amount IS NOT NULL) AS total_file_id,
    stored_total IS DISTINCT FROM last(total_amount ORDER BY arrival) AS differs
FROM versions JOIN links USING (dealer_code)
GROUP BY link_id, ro_no
