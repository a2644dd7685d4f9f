WITH $days, runs AS (
    SELECT *, $tier AS categoria,
           row_number() OVER (PARTITION BY idpersona ORDER BY processing_date)
           - row_number() OVER (PARTITION BY idpersona, equipovoleyplaya, categoria ORDER BY processing_date)
               AS run
    FROM days
)
SELECT idpersona, min(processing_date) AS valid_from,
       lead(min(processing_date)) OVER (PARTITION BY idpersona ORDER BY min(processing_date)) AS valid_to,
       equipovoleyplaya, categoria, count(*) AS day_records, max(puntos) AS max_puntos
FROM runs
GROUP BY idpersona, equipovoleyplaya, categoria, run
