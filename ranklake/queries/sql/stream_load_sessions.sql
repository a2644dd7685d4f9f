WITH $records, openings AS (
    SELECT arrival_ts AS first_ts
    FROM (SELECT DISTINCT arrival_ts FROM stream_records)
    QUALIFY coalesce(arrival_ts > lag(arrival_ts) OVER (ORDER BY arrival_ts) + INTERVAL 30 MINUTE, true)
)
SELECT first_ts, max(arrival_ts) AS last_ts, count(*) AS records, count(*) FILTER (NOT ok) AS failed_records
FROM records ASOF JOIN openings ON arrival_ts >= first_ts
GROUP BY first_ts
