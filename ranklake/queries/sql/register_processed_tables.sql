SELECT 'points_category' AS table_name, $tier AS partition_value, count(*) AS row_count
FROM raw_players
GROUP BY ALL
UNION ALL
SELECT 'team_aggregation', nullif(equipovoleyplaya, ''), count(*)
FROM (SELECT DISTINCT equipovoleyplaya FROM raw_players)
GROUP BY ALL
