-- Each marketplace event with the equipment that was first looked up for its specification.
WITH listings AS (
    SELECT *, from_json(
        TRY_CAST(body AS JSON),
        '{"Specification": {"SpecificationCode": "VARCHAR"}}'
    ) AS doc
    FROM landed_files
    WHERE feed = 'listing_event' AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), answers AS (
    SELECT *, from_json(
        TRY_CAST(body AS JSON),
        '{"code": "VARCHAR", "results": [{"equipmentname": "VARCHAR"}]}'
    ) AS doc
    FROM landed_files
    WHERE feed = 'option_lookup' AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), cached AS (
    SELECT
        doc.code AS spec_code,
        file_id AS lookup_file_id,
        [r.equipmentname FOR r IN coalesce(doc.results, []) IF r.equipmentname <> ''] AS options
    FROM answers
    QUALIFY row_number() OVER (PARTITION BY spec_code ORDER BY landed_at, file_id) = 1
)
SELECT
    file_id,
    spec_code,
    CASE WHEN spec_code IS NULL THEN 'no_code' WHEN lookup_file_id IS NULL THEN 'miss' ELSE 'hit' END AS outcome,
    lookup_file_id,
    options
FROM (SELECT file_id, nullif(doc.Specification.SpecificationCode, '') AS spec_code FROM listings)
LEFT JOIN cached USING (spec_code)
