WITH $elements, delivered AS (
    SELECT element ->> '$.EquipoVoleyPlaya' AS equipovoleyplaya,
           element ->> '$.Puntos' AS points_text,
           $written_points AS puntos
    FROM elements
    WHERE sent AND (puntos IS NOT NULL OR NOT json_exists(element, '$.Puntos'))
)
SELECT equipovoleyplaya, $team_figures,
       count(*) FILTER (puntos >= 10000) AS platino_rows,
       rank() OVER (ORDER BY sum(puntos) DESC NULLS LAST) AS place
FROM delivered
WHERE equipovoleyplaya <> ''
GROUP BY equipovoleyplaya
