WITH $days, steps AS (
    SELECT *, lag(equipovoleyplaya) OVER (PARTITION BY idpersona ORDER BY processing_date) AS from_team
    FROM days
    WHERE equipovoleyplaya <> ''
)
SELECT from_team, equipovoleyplaya AS to_team, count(*) AS moves, count(DISTINCT idpersona) AS players,
       sum(puntos) AS moved_puntos, max(processing_date) AS last_date
FROM steps
WHERE from_team <> equipovoleyplaya
GROUP BY ALL
