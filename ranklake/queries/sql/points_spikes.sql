WITH $days, neighbours AS (
    SELECT idpersona, processing_date, lag(puntos) OVER career AS previous_puntos, puntos,
           lead(puntos) OVER career AS next_puntos
    FROM days
    WHERE puntos > 0
    WINDOW career AS (PARTITION BY idpersona ORDER BY processing_date)
)
SELECT *, CASE WHEN puntos >= 5 * previous_puntos AND puntos >= 5 * next_puntos THEN 'up'
               WHEN previous_puntos >= 5 * puntos AND next_puntos >= 5 * puntos THEN 'down' END AS direction
FROM neighbours
WHERE direction IS NOT NULL
