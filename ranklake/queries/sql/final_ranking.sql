WITH $standings
SELECT idpersona, equipovoleyplaya, puntos,
       rank() OVER (PARTITION BY equipovoleyplaya ORDER BY puntos DESC NULLS LAST) AS place
FROM standings
