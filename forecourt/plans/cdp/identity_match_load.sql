-- Each consumer's identity keys from the latest match result that has them.
WITH files AS (
    SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM landed_files WHERE feed = 'match_result'
), split AS (
    SELECT
        file_id, landed_at, dealer_code,
        string_split(lower(lines[1]), '|^|') AS header,
        string_split(unnest(lines[2:]), '|^|') AS fields,
        generate_subscripts(lines[2:], 1) AS line_no
    FROM files
), matches AS (
    SELECT
        file_id, landed_at, dealer_code,
        fields[list_position(header, 'ext_consumer_id')] AS ext_consumer_id,
        first(fields[list_position(header, 'master_guid')] ORDER BY line_no) AS master_guid,
        first(fields[list_position(header, 'dealer_guid')] ORDER BY line_no) AS dealer_guid,
        count(DISTINCT fields[list_position(header, 'master_guid')]) AS guids
    FROM split
    WHERE len(fields) = len(header) AND fields[list_position(header, 'match_result')] = '1'
    GROUP BY ALL
)
SELECT
    dealer_code,
    ext_consumer_id,
    nullif(last(master_guid ORDER BY landed_at, file_id), '') AS master_guid,
    nullif(last(dealer_guid ORDER BY landed_at, file_id), '') AS dealer_guid,
    timezone('UTC', min(landed_at)) AS created_at,
    last(file_id ORDER BY landed_at, file_id) AS last_file_id,
    count(*) AS files,
    max(guids) > 1 AS guid_conflict
FROM matches
WHERE ext_consumer_id <> ''
GROUP BY dealer_code, ext_consumer_id
