-- One repair order per file, dealer and number, with its first line's values and all operations.
WITH orders AS (
    SELECT
        * EXCLUDE (model_year, mileage),
        TRY_CAST(regexp_extract(model_year, '^\s*(-?\d+)\s*$', 1) AS INTEGER) AS model_year,
        TRY_CAST(regexp_extract(mileage, '^\s*(-?\d+)\s*$', 1) AS INTEGER) AS mileage,
        list(struct_pack(op_code, op_desc)) OVER whole_order AS op_codes
    FROM (SELECT DISTINCT * FROM ro_lines WHERE ro_no <> '')
    WINDOW whole_order AS (
        PARTITION BY file_id, dealer_code, ro_no ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY line_no = min(line_no) OVER whole_order
)
SELECT
    file_id, dealer_code, ro_no,
    TRY_CAST(regexp_extract(open_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS open_date,
    TRY_CAST(regexp_extract(close_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS close_date,
    TRY_CAST(regexp_extract(ro_total, '^\s*(-?\d+(\.\d+)?)\s*$', 1) AS DOUBLE) AS total_amount,
    customer_no, vin,
    TRY_CAST(regexp_extract(zip, '^\s*(-?\d+)\s*$', 1) AS BIGINT)::VARCHAR AS postal_code,
    nullif(regexp_extract(phones, 'Cell:(\d+)', 1), '') AS cell_phone,
    nullif(regexp_extract(phones, 'Home:(\d+)', 1), '') AS home_phone,
    model_year, mileage,
    CASE
        WHEN mileage <> 0 AND model_year <> 0 THEN if(mileage > 3000 AND model_year < 2025, 'U', 'N')
    END AS new_or_used,
    op_codes
FROM orders
