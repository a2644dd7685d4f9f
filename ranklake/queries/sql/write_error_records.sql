WITH $records
SELECT sequence_no, coalesce(recordid, 'unknown') AS recordid, partition_key, arrival_ts,
       coalesce(data_b64, '') AS data_b64, error_type
FROM records
WHERE NOT ok
