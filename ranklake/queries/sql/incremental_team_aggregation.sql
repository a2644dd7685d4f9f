SELECT equipovoleyplaya, $team_figures, max(processing_date) AS last_date FROM raw_players GROUP BY ALL
