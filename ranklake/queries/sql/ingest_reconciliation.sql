WITH $records
SELECT processing_date, count(*) AS received,
       count(*) FILTER (ok) AS ok_records, count(*) FILTER (NOT ok) AS failed_records,
       count(*) FILTER (ok AND puntos IS NULL) AS ok_without_points,
       count(*) - count(DISTINCT sequence_no) AS redelivered,
       count(DISTINCT sequence_no) - count(DISTINCT [partition_key, data_b64]) AS resent
FROM records
GROUP BY ALL
