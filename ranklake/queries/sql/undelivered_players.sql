WITH $records, ranked AS (
    SELECT idpersona, count(*) AS entries FROM ranking_entries WHERE idpersona IS NOT NULL GROUP BY ALL
), failures AS (
    SELECT partition_key AS idpersona, count(DISTINCT sequence_no) AS failed, max(arrival_ts) AS last_failed_ts
    FROM records
    WHERE NOT ok
    GROUP BY partition_key
)
SELECT idpersona, entries, coalesce(failed, 0) AS failed_records, last_failed_ts,
       if(failed > 0, 'all_failed', 'never_sent') AS reason
FROM ranked LEFT JOIN failures USING (idpersona) ANTI JOIN (FROM records WHERE ok) USING (idpersona)
