WITH $standings
SELECT equipovoleyplaya, count(*) AS players, min(puntos) AS min_puntos,
       quantile_cont(puntos, 0.25) AS q1_puntos, quantile_cont(puntos, 0.5) AS median_puntos,
       quantile_cont(puntos, 0.75) AS q3_puntos, max(puntos) AS max_puntos,
       stddev_samp(puntos) AS stddev_puntos
FROM standings
WHERE puntos IS NOT NULL
GROUP BY ALL
