WITH $objects, players AS (
    SELECT document ->> '$.EquipoVoleyPlaya' AS team, document ->> '$.Puntos' AS points_text,
           $decimal_points AS puntos
    FROM objects
)
SELECT 'points_category' AS table_name, $tier AS group_value, count(*) AS records, sum(puntos) AS total_puntos
FROM players
GROUP BY ALL
UNION ALL
SELECT 'team_aggregation', nullif(team, ''), count(*), sum(puntos) FROM players GROUP BY ALL
