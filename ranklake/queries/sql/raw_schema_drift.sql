WITH $objects, fields AS (
    SELECT processing_date, f.key AS field_name,
           CASE WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN f.type = 'VARCHAR' THEN 'string' ELSE lower(f.type) END AS kind
    FROM objects, json_each(document) f
    WHERE f.type <> 'NULL'
), present AS (
    SELECT processing_date, field_name, string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds_now,
           count(*) AS filled
    FROM fields
    GROUP BY ALL
), dates AS (
    SELECT processing_date, lead(processing_date) OVER (ORDER BY processing_date) AS next_date
    FROM (SELECT DISTINCT processing_date FROM objects)
), earlier AS (
    SELECT next_date AS processing_date, field_name, kinds_now AS kinds_before
    FROM present JOIN dates USING (processing_date)
    WHERE next_date IS NOT NULL
)
SELECT processing_date, field_name, kinds_before, kinds_now, coalesce(filled, 0) AS filled_lines,
       CASE WHEN kinds_before IS NULL THEN 'added' WHEN kinds_now IS NULL THEN 'removed'
            WHEN kinds_before <> kinds_now THEN 'retyped' ELSE 'same' END AS drift
FROM present FULL JOIN earlier USING (processing_date, field_name)
