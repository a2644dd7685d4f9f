WITH $records
SELECT sequence_no, decode_error IS NULL AS decoded,
       document ->> '$.processing_date' AS date_key, equipovoleyplaya AS team_key,
       coalesce(date_key <> '' AND team_key <> '', false) AS routable
FROM records
