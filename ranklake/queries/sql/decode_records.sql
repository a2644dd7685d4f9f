WITH $records
SELECT sequence_no, decode_error AS error_type,
       if(decode_error IS NULL, coalesce(array_to_string(list_sort(json_keys(document)), ','), ''), NULL)
           AS field_names
FROM records
