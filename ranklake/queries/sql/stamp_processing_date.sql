WITH $records
SELECT sequence_no, document ->> '$.processing_date' AS sent_date, processing_date
FROM records
WHERE decode_error IS NULL
