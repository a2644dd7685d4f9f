WITH teams AS (SELECT equipovoleyplaya, $team_figures FROM raw_players GROUP BY ALL)
SELECT idpersona, processing_date, equipovoleyplaya, puntos, $tier AS categoria,
       total_puntos_equipo, media_puntos_equipo,
       puntos / nullif(total_puntos_equipo, 0) AS team_share, puntos > media_puntos_equipo AS above_mean
FROM raw_players JOIN teams USING (equipovoleyplaya)
WHERE equipovoleyplaya <> ''
