-- The version of each appointment that stands after all messages.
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
), beginnings AS (
    SELECT
        dealer_code,
        appointment_no,
        first(CASE WHEN NOT rescheduled THEN updated_at END ORDER BY landed_at, message_id) AS created_at
    FROM messages
    GROUP BY ALL
)
SELECT
    link_id, appointment_no, message_id, slot_date, slot_time, vin, converted_ro_no, rescheduled, updated_at,
    beginnings.created_at
FROM standing JOIN beginnings USING (dealer_code, appointment_no) JOIN links USING (dealer_code)
