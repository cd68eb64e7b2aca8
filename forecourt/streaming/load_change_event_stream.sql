-- Per file and dealer link, the orders that it touched and how many of them were new.
WITH links AS (
    SELECT * FROM dealer_links WHERE domain = 'dms' AND (is_active OR active_sales OR active_chat)
), lines AS (
    SELECT *, file_id = first(file_id) OVER (PARTITION BY dealer_code, ro_no ORDER BY landed_at, file_id) AS is_new
    FROM ro_lines
    WHERE ro_no <> ''
)
SELECT
    file_id, link_id, partner, dealer_code,
    'service_repair_order' AS table_name,
    list_sort(list(DISTINCT ro_no)) AS ro_nos,
    count(DISTINCT ro_no) FILTER (is_new) AS new_orders
FROM lines JOIN links USING (dealer_code)
GROUP BY ALL
