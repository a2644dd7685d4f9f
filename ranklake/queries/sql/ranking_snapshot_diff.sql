WITH $standings, entries AS (
    SELECT idpersona, equipovoleyplaya, $written_points AS puntos
    FROM (SELECT idpersona, equipovoleyplaya, puntos AS points_text FROM ranking_entries)
    WHERE idpersona IS NOT NULL
), incoming AS (
    FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY idpersona ORDER BY puntos DESC NULLS LAST, equipovoleyplaya DESC NULLS LAST) = 1
)
SELECT coalesce(s.idpersona, n.idpersona) AS idpersona,
       CASE WHEN s.idpersona IS NULL THEN 'added' WHEN n.idpersona IS NULL THEN 'missing'
            WHEN s.puntos IS NOT DISTINCT FROM n.puntos
             AND s.equipovoleyplaya IS NOT DISTINCT FROM n.equipovoleyplaya THEN 'same'
            ELSE 'changed' END AS outcome,
       s.puntos AS old_puntos, n.puntos AS new_puntos,
       s.equipovoleyplaya AS old_team, n.equipovoleyplaya AS new_team
FROM standings s FULL JOIN incoming n ON s.idpersona = n.idpersona
