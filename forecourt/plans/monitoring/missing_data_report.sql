-- Per day, kind of data and partner, the active dealers from which nothing landed.
WITH expected AS (
    SELECT
        *,
        unnest(
            if(domain = 'dms', ['repair_order', 'vehicle_sale'], ['new_lead', 'lead_update', 'activity'])
        ) AS data_type
    FROM dealer_links
    WHERE domain IN ('dms', 'crm') AND (is_active OR active_sales OR active_chat)
), calendar AS (
    SELECT *, unnest(generate_series(DATE '2025-02-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS report_date
    FROM expected
), arrivals AS (
    SELECT dealer_code, landed_at, 'repair_order' AS data_type FROM ro_lines
    UNION ALL SELECT dealer_code, landed_at, 'vehicle_sale' FROM deal_records
    UNION ALL SELECT dealer_code, landed_at, 'new_lead' FROM lead_records
    UNION ALL SELECT dealer_code, landed_at, 'lead_update' FROM lead_changes WHERE kind = 'lead'
    UNION ALL SELECT dealer_code, landed_at, 'activity' FROM lead_changes WHERE kind = 'activity'
), days_heard AS (
    SELECT DISTINCT dealer_code, data_type, timezone('UTC', landed_at)::DATE AS report_date, true AS heard
    FROM arrivals
)
SELECT
    report_date, data_type, partner,
    count(*) FILTER (heard IS NULL) AS silent_links,
    count(*) AS active_links,
    list_sort(list(DISTINCT dealer_id) FILTER (heard IS NULL)) AS dealer_ids
FROM calendar LEFT JOIN days_heard USING (dealer_code, data_type, report_date)
GROUP BY ALL
HAVING silent_links > 0
