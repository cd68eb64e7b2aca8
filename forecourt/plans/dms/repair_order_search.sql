-- The pages of one partner's repair orders that were opened in a range of days.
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
), orders AS (
    SELECT
        dealer_code,
        ro_no,
        last(open_date ORDER BY arrival) FILTER (open_date IS NOT NULL) AS open_date,
        last(total_amount ORDER BY arrival) FILTER (total_amount IS NOT NULL) AS total_amount,
        last(struct_pack(customer_no, last_name) ORDER BY arrival) AS consumer,
        last(struct_pack(vin, make) ORDER BY arrival) AS vehicle
    FROM versions
    GROUP BY dealer_code, ro_no
)
SELECT
    link_id,
    ro_no,
    ((row_number() OVER (ORDER BY link_id, ro_no) - 1) // 1000 + 1)::INTEGER AS page,
    page * 1000 < count(*) OVER () AS has_next_page,
    open_date,
    total_amount,
    struct_pack(dealer_id, dealer_name) AS dealer,
    consumer,
    vehicle,
    coalesce(codes.op_codes, []) AS op_codes
FROM orders JOIN links USING (dealer_code) LEFT JOIN codes USING (dealer_code, ro_no)
WHERE partner = 'alder' AND open_date BETWEEN DATE '2025-02-10' AND DATE '2025-03-20'
