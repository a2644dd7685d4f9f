WITH $objects, loaded AS (
    SELECT document, document ->> '$.Puntos' AS points_text, $decimal_points AS puntos,
           unnest(range(1 + (processing_date >= '2025-08-11')::int + (processing_date >= '2025-08-25')::int, 4)) AS run_no
    FROM objects
), runs AS (
    SELECT run_no, count(*) AS table_rows, count(puntos) AS scored_rows FROM loaded GROUP BY ALL
), fields AS (
    SELECT run_no, f.key AS field_name, nullif(replace(f.type, 'UBIGINT', 'BIGINT'), 'NULL') AS kind
    FROM loaded, json_each(document) f
    WHERE f.key NOT IN ('Puntos', 'Categoria', 'processing_date')
), described AS (
    SELECT run_no, field_name, $field_type AS field_type, count(kind) AS filled_rows FROM fields GROUP BY ALL
    UNION ALL
    SELECT run_no, 'Puntos', 'double', scored_rows FROM runs
    UNION ALL
    SELECT run_no, unnest(['Categoria', 'processing_date']), 'string', table_rows FROM runs
)
SELECT run_no::int AS run_no, field_name, field_type, table_rows, filled_rows
FROM described JOIN runs USING (run_no)
