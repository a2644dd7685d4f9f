WITH $records, scored AS (
    SELECT DISTINCT sequence_no, idpersona, arrival_ts, puntos, $tier AS tier
    FROM records
    WHERE ok AND idpersona IS NOT NULL AND puntos IS NOT NULL
)
SELECT sequence_no, idpersona, arrival_ts, puntos, lag(tier) OVER career AS from_categoria,
       tier AS to_categoria, puntos > lag(puntos) OVER career AS promoted
FROM scored
WINDOW career AS (PARTITION BY idpersona ORDER BY arrival_ts, sequence_no)
QUALIFY from_categoria <> to_categoria
