WITH $standings
SELECT idpersona, equipovoleyplaya, apellidosnombre, puntos,
       rank() OVER team AS place, max(puntos) OVER team - puntos AS gap_to_leader
FROM standings
WHERE equipovoleyplaya <> '' AND puntos IS NOT NULL
WINDOW team AS (PARTITION BY equipovoleyplaya ORDER BY puntos DESC)
QUALIFY place <= 3
