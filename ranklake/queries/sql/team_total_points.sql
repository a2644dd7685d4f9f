SELECT equipovoleyplaya, sum(puntos) AS total_puntos_equipo FROM raw_players GROUP BY ALL
