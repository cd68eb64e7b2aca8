-- Each domain's active links with their settings, in pages by creation date.
WITH links AS (
    SELECT *, TRY_CAST(metadata AS JSON) AS settings FROM dealer_links WHERE is_active OR active_sales OR active_chat
)
SELECT
    link_id, domain, partner, dealer_name,
    ((row_number() OVER (PARTITION BY domain ORDER BY created_at, link_id) - 1) // 100 + 1)::INTEGER AS page,
    count(*) OVER (PARTITION BY domain) AS total_links,
    ceil(count(*) OVER (PARTITION BY domain) / 100)::INTEGER AS total_pages,
    nullif(settings ->> '$.historical_pull.status', '') AS historical_status,
    nullif(settings ->> '$.oem_partner.name', '') AS oem_partner,
    list_sort([
        product FOR product IN coalesce(json_keys(settings, '$.syndications'), [])
        IF json_extract_string(settings, '$.syndications.' || product || '.active') = 'true'
    ]) AS products,
    list_sort(list_distinct([o.service_type FOR o IN coalesce(op_codes, []) IF o.service_type <> ''])) AS service_types
FROM links
