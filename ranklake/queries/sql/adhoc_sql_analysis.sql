SELECT equipovoleyplaya, count(DISTINCT idpersona) AS players, max(processing_date) AS last_date,
       count(*) AS numero_jugadores, sum(puntos) AS total_puntos_equipo,
       count(*) FILTER (puntos >= 10000) AS elite_rows,
       coalesce(sum(puntos) FILTER (puntos >= 10000), 0) / nullif(sum(puntos), 0) AS elite_share
FROM raw_players
WHERE equipovoleyplaya <> ''
GROUP BY ALL
