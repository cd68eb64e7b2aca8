-- The pages of March's appointments, with the operations and contracts of all their messages.
WITH links AS (
    SELECT * FROM dealer_links WHERE domain = 'dms' AND (is_active OR active_sales OR active_chat)
), messages AS (
    SELECT DISTINCT
        *,
        CASE WHEN trans_type <> '' THEN timezone('UTC', sent_at) END AS updated_at,
        CASE WHEN trans_type <> '' THEN upper(trans_type) IN ('UPDATE', 'DELETE') END AS rescheduled
    FROM appointment_messages
    WHERE appointment_no <> ''
), judged AS (
    SELECT *, max(updated_at) OVER earlier IS NULL OR (max(updated_at) OVER earlier < updated_at) IS TRUE AS applies
    FROM messages
    WINDOW earlier AS (
        PARTITION BY dealer_code, appointment_no ORDER BY landed_at, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), standing AS (
    SELECT * FROM judged
    WHERE applies
    QUALIFY row_number() OVER (PARTITION BY dealer_code, appointment_no ORDER BY landed_at DESC, message_id DESC) = 1
), listed AS (
    SELECT dealer_code, appointment_no, flatten(list(op_codes)) AS operations, flatten(list(contracts)) AS agreements
    FROM messages
    GROUP BY ALL
), dated AS (
    SELECT * REPLACE (TRY_CAST(regexp_extract(slot_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS slot_date) FROM standing
)
SELECT
    link_id,
    appointment_no,
    ((row_number() OVER (ORDER BY link_id, appointment_no) - 1) // 1000 + 1)::INTEGER AS page,
    slot_date,
    dealer_name,
    vin,
    list_sort(list_distinct([o.op_code FOR o IN operations IF o.op_code <> ''])) AS op_codes,
    list_sort(list_distinct([a.contract_no FOR a IN agreements IF a.contract_no <> ''])) AS contract_nos
FROM dated JOIN listed USING (dealer_code, appointment_no) JOIN links USING (dealer_code)
WHERE slot_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
