-- The real dealer system of the service consumers that exactly one dealer has as a customer.
WITH consumers AS (
    SELECT DISTINCT *, (lower(vendor_name) = 'unified_dms_layer' AND dms_consumer_id <> '') IS TRUE AS is_asked
    FROM consumer_rows
    WHERE product = 'service'
), owners AS (
    SELECT c.file_id, c.line_no, count(DISTINCT dealer_id) AS dealers, upper(arg_max(partner, link_id)) AS partner
    FROM consumers AS c
    JOIN ro_lines AS line ON line.customer_no = c.dms_consumer_id
    JOIN dealer_links AS link ON link.dealer_code = line.dealer_code AND domain = 'dms'
    WHERE (coalesce(c.email, '') = '' OR lower(c.email) = lower(line.email))
        AND coalesce(c.phone, '') IN (
            '', regexp_extract(phones, 'Cell:(\d+)', 1), regexp_extract(phones, 'Home:(\d+)', 1)
        )
    GROUP BY ALL
)
SELECT
    file_id,
    line_no,
    CASE
        WHEN NOT is_asked THEN 'untouched'
        WHEN dealers = 1 THEN 'found'
        WHEN dealers > 1 THEN 'ambiguous'
        ELSE 'not_found'
    END AS outcome,
    CASE outcome WHEN 'untouched' THEN vendor_name WHEN 'found' THEN partner ELSE '' END AS vendor_name,
    if(outcome IN ('untouched', 'found'), dms_consumer_id, '') AS dms_consumer_id
FROM consumers LEFT JOIN owners USING (file_id, line_no)
