-- The mapped operation codes that the vendor's latest offer lacks.
WITH links AS (
    SELECT * FROM dealer_links WHERE domain = 'booking' AND (is_active OR active_sales OR active_chat)
), offers AS (
    SELECT dealer_code, file_id, TRY_CAST(body AS JSON) ->> '$.op_codes[*]' AS offered
    FROM landed_files
    WHERE feed = 'vendor_op_codes'
    QUALIFY row_number() OVER (PARTITION BY dealer_code ORDER BY landed_at DESC, file_id DESC) = 1
), compared AS (
    SELECT
        *,
        [o.op_code FOR o IN op_codes IF o.op_code <> '' AND list_contains(offered, o.op_code) IS NOT TRUE] AS missing
    FROM links LEFT JOIN offers USING (dealer_code)
)
SELECT
    link_id,
    dealer_name,
    if(len(offered) > 0, 'gaps', 'unchecked') AS outcome,
    file_id,
    CASE WHEN outcome = 'gaps' THEN array_to_string(list_sort(list_distinct(missing)), ', ') END AS missing_codes
FROM compared
WHERE missing <> []
