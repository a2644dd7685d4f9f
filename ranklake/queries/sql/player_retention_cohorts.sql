WITH $days, careers AS (
    SELECT idpersona, processing_date, min(processing_date) OVER (PARTITION BY idpersona) AS debut FROM days
), cells AS (
    SELECT debut[:7] AS cohort_month,
           date_diff('month', debut::DATE, processing_date::DATE)::INT AS months_since,
           count(DISTINCT idpersona) AS active_players
    FROM careers
    GROUP BY ALL
)
SELECT *, first_value(active_players) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_players,
       active_players / cohort_players AS retention
FROM cells
