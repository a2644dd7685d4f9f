WITH $records
SELECT equipovoleyplaya, $team_figures FROM records WHERE ok GROUP BY ALL
