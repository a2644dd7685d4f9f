WITH $standings, loaded AS (
    SELECT equipovoleyplaya, count(*) AS numero_jugadores, sum(puntos) AS total_puntos_equipo
    FROM raw_players
    GROUP BY ALL
), standing AS (
    SELECT equipovoleyplaya AS team, count(*) AS players, sum(puntos) AS current_puntos
    FROM standings
    GROUP BY ALL
)
SELECT loaded.*, coalesce(players, 0) AS current_players, current_puntos,
       total_puntos_equipo / nullif(current_puntos, 0) AS inflation
FROM loaded LEFT JOIN standing ON team IS NOT DISTINCT FROM equipovoleyplaya
