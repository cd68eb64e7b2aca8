-- The support alerts in the logs, split into title and content.
WITH alerts AS (
    SELECT *, string_split(message, '[SUPPORT ALERT]')[2] AS alert, string_split(alert, '[CONTENT]') AS parts
    FROM service_logs
    WHERE contains(message, '[SUPPORT ALERT]')
)
SELECT
    log_id,
    timezone('UTC', logged_at) AS logged_at,
    log_group || '/' || log_stream AS source,
    len(parts) = 2 AS well_formed,
    trim(if(well_formed, parts[1], alert), E' \t\r\n') AS title,
    CASE WHEN well_formed THEN trim(parts[2], E' \t\r\n') END AS content
FROM alerts
