-- The batches of 1000 rows that each consumer file is cut into.
WITH numbered AS (
    SELECT *, ((row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1) // 1000)::INTEGER AS batch_no
    FROM (SELECT DISTINCT file_id, line_no FROM consumer_rows)
)
SELECT file_id, batch_no, min(line_no) AS first_line, max(line_no) AS last_line, count(*)::INTEGER AS row_count
FROM numbered
GROUP BY ALL
