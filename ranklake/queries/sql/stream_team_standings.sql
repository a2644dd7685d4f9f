WITH $records, $current_records
SELECT equipovoleyplaya, count(*) AS players, sum(puntos) AS total_puntos, max(puntos) AS max_puntos
FROM current_records
GROUP BY ALL
