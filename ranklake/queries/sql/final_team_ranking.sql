SELECT equipovoleyplaya, $team_figures, rank() OVER (ORDER BY sum(puntos) DESC NULLS LAST) AS place
FROM raw_players
WHERE equipovoleyplaya <> ''
GROUP BY equipovoleyplaya
