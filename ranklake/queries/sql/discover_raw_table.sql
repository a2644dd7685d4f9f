WITH $objects, fields AS (
    SELECT processing_date, f.key AS field_name, nullif(replace(f.type, 'UBIGINT', 'BIGINT'), 'NULL') AS kind
    FROM objects, json_each(document) f
    WHERE f.key <> 'processing_date'
    UNION ALL
    SELECT processing_date, 'processing_date', 'VARCHAR' FROM objects
)
SELECT field_name,
       $field_type AS field_type,
       count(kind) AS filled_lines,
       count(DISTINCT processing_date) FILTER (kind IS NOT NULL) AS filled_dates,
       field_name = 'processing_date' AS is_partition
FROM fields
GROUP BY field_name
