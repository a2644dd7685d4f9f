WITH $elements, sends AS (SELECT file_id, count(*) AS records FROM elements WHERE sent GROUP BY ALL)
SELECT min(file_id) AS first_file_id, count(*) AS copies, coalesce(max(records), 0) AS records_sent
FROM files LEFT JOIN sends USING (file_id)
GROUP BY file_text
