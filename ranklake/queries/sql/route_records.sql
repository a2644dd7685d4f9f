WITH $records
SELECT sequence_no, coalesce(recordid, 'unknown') AS recordid,
       if(ok, 'Ok', 'ProcessingFailed') AS result, error_type
FROM records
