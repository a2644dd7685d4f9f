WITH jobs AS (
    SELECT 'points_category_classification' AS job_name, 'FAILED' AS first_status, count(*) AS size
    FROM raw_players
    UNION ALL
    SELECT 'team_aggregation', 'SKIPPED', count(*) FROM (SELECT DISTINCT equipovoleyplaya FROM raw_players)
)
SELECT run_no, job_name, if(run_no = 1, first_status, 'SUCCEEDED') AS status,
       if(run_no = 1, 0, size) AS output_rows
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM jobs)
