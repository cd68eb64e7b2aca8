-- The files sent to the matching partner that got no result for their dealer and day.
WITH files AS (
    SELECT *, TRY_CAST(array_to_string(string_split(path, '/')[4:6], '-') AS DATE) AS sent_date FROM landed_files
)
SELECT file_id, dealer_code, sent_date, path
FROM files ANTI JOIN (SELECT * FROM files WHERE feed = 'match_result') USING (dealer_code, sent_date)
WHERE feed = 'pii_listing' AND sent_date <= DATE '2025-03-30'
