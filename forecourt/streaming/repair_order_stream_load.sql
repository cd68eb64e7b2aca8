-- The repair-order table that the stream ends with.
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
), codes AS (
    SELECT dealer_code, ro_no, list_sort(list(DISTINCT op_code)) AS op_codes
    FROM ro_lines
    WHERE op_code <> ''
    GROUP BY ALL
)
SELECT
    link_id,
    ro_no,
    last(open_date ORDER BY arrival) FILTER (open_date IS NOT NULL) AS open_date,
    last(close_date ORDER BY arrival) FILTER (close_date IS NOT NULL) AS close_date,
    last(advisor ORDER BY arrival) FILTER (advisor IS NOT NULL) AS advisor,
    last(total_amount ORDER BY arrival) FILTER (total_amount IS NOT NULL) AS total_amount,
    last(file_id ORDER BY arrival) AS last_file_id,
    coalesce(any_value(codes.op_codes), []) AS op_codes
FROM versions JOIN links USING (dealer_code) LEFT JOIN codes USING (dealer_code, ro_no)
GROUP BY link_id, ro_no
