SELECT equipovoleyplaya, count(*) AS numero_jugadores FROM raw_players GROUP BY ALL
