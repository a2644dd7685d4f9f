WITH repeats AS (
    SELECT processing_date, puntos, count(*) AS copies
    FROM raw_players
    GROUP BY processing_date, idpersona, apellidosnombre, puntos, equipovoleyplaya
)
SELECT processing_date, sum(copies)::BIGINT AS records, count(*) AS kept_records,
       records - kept_records AS surplus_records, coalesce(sum((copies - 1) * puntos), 0) AS surplus_puntos,
       surplus_records * 10 > records AS double_load
FROM repeats
GROUP BY processing_date
