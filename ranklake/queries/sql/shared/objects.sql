objects AS (
    SELECT processing_date, if(json_valid(json_line), json_line, NULL) AS document
    FROM raw_lines
    WHERE json_type(document) = 'OBJECT'
)
