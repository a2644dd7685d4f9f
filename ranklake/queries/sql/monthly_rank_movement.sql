WITH $days, months AS (
    SELECT idpersona, processing_date[:7] AS ranking_month, puntos
    FROM days
    QUALIFY row_number() OVER (PARTITION BY idpersona, ranking_month ORDER BY processing_date DESC) = 1
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY ranking_month ORDER BY puntos DESC NULLS LAST) AS place FROM months
)
SELECT r.*, p.place AS previous_place, p.place - r.place AS places_gained
FROM ranked r
LEFT JOIN ranked p ON p.idpersona = r.idpersona
    AND p.ranking_month = strftime((r.ranking_month || '-01')::DATE - 1, '%Y-%m')
