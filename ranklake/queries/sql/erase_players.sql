WITH lines AS (
    SELECT processing_date, if(json_valid(json_line), json_line, NULL) AS document,
           json_type(document) = 'OBJECT' AS is_record,
           document ->> '$.IdPersona' AS player, document ->> '$.EquipoVoleyPlaya' AS team,
           document ->> '$.Puntos' AS points_text, $decimal_points AS puntos
    FROM raw_lines
), judged AS (
    SELECT *, coalesce(player NOT IN (SELECT idpersona FROM raw_players WHERE NOT licencia.vigente), true) AS stays
    FROM lines
), stored AS (
    SELECT 'raw' AS table_name, processing_date AS group_value, stays, puntos FROM judged
    UNION ALL
    SELECT 'points_category', $tier, stays, puntos FROM judged WHERE is_record
    UNION ALL
    SELECT 'team_aggregation', nullif(team, ''), stays, puntos FROM judged WHERE is_record
)
SELECT table_name, group_value, count(*) AS records_before, count(*) FILTER (stays) AS records_after,
       sum(puntos) FILTER (stays) AS total_puntos
FROM stored
GROUP BY ALL
