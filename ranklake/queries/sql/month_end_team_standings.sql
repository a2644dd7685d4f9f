WITH $days, chosen AS (
    SELECT ranking_month, equipovoleyplaya, puntos
    FROM (SELECT DISTINCT processing_date[:7] AS ranking_month FROM raw_players)
    JOIN days ON date_diff('month', processing_date::DATE, (ranking_month || '-01')::DATE) BETWEEN 0 AND 2
    QUALIFY row_number() OVER (PARTITION BY ranking_month, idpersona ORDER BY processing_date DESC) = 1
)
SELECT ranking_month, equipovoleyplaya, count(*) AS players, sum(puntos) AS total_puntos,
       rank() OVER (PARTITION BY ranking_month ORDER BY sum(puntos) DESC NULLS LAST) AS place
FROM chosen
WHERE equipovoleyplaya <> ''
GROUP BY ranking_month, equipovoleyplaya
