WITH $records, $current_records
SELECT idpersona, apellidosnombre, puntos, equipovoleyplaya, arrival_ts,
       rank() OVER (ORDER BY puntos DESC) AS place
FROM current_records
WHERE puntos IS NOT NULL
QUALIFY place <= 100
