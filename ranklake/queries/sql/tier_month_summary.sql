SELECT coalesce(month, 'ALL') AS ranking_month, coalesce(tier, 'ALL') AS categoria, count(*) AS records,
       count(DISTINCT idpersona) AS players, sum(puntos) AS total_puntos, avg(puntos) AS mean_puntos
FROM (SELECT processing_date[:7] AS month, $tier AS tier, idpersona, puntos FROM raw_players)
GROUP BY CUBE (month, tier)
