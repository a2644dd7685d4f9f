WITH $records
SELECT date_trunc('minute', arrival_ts) AS window_start, count(*) AS records,
       count(*) FILTER (NOT ok) AS failed_records, coalesce(sum(length(data_b64)), 0)::BIGINT AS data_chars,
       count(*) FILTER (NOT ok) * 10 > count(*) AS alert
FROM records
GROUP BY window_start
