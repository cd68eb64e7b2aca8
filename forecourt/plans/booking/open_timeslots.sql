-- The free slots within the range of each valid search, with offsets dropped.
WITH files AS (
    SELECT *, from_json(
        TRY_CAST(body AS JSON),
        '{"start": "VARCHAR", "end": "VARCHAR", "slots": [{"at": "VARCHAR", "minutes": "INTEGER"}]}'
    ) AS doc
    FROM landed_files
    WHERE feed = 'vendor_slots' AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), slots AS (
    SELECT *, unnest(doc.slots) AS slot, generate_subscripts(doc.slots, 1)::INTEGER AS position FROM files
), timed AS (
    SELECT
        *,
        '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:?\d\d)?$' AS iso_time,
        TRY_CAST(left(regexp_extract(doc.start, iso_time), 19) AS TIMESTAMP) AS starts,
        TRY_CAST(left(regexp_extract(doc."end", iso_time), 19) AS TIMESTAMP) AS ends,
        TRY_CAST(left(regexp_extract(slot."at", iso_time), 19) AS TIMESTAMP) AS free_at
    FROM slots
)
SELECT file_id, position, dealer_code, left(slot."at", 19) AS timeslot, slot.minutes AS duration_minutes
FROM timed
WHERE starts < ends AND ends::DATE - starts::DATE <= 6 AND free_at BETWEEN starts AND ends
