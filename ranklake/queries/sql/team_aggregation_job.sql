SELECT equipovoleyplaya, $team_figures FROM raw_players GROUP BY ALL
