WITH stored AS (
    FROM raw_players
    QUALIFY processing_date NOT BETWEEN '2025-03-01' AND '2025-03-31'
        OR row_number() OVER (
            PARTITION BY processing_date, idpersona, apellidosnombre, puntos, equipovoleyplaya) = 1
)
SELECT processing_date, $tier AS categoria, count(*) AS records, sum(puntos) AS total_puntos
FROM stored
GROUP BY ALL
