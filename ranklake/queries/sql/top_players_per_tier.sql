WITH $standings
SELECT idpersona, $tier AS categoria, apellidosnombre, puntos,
       rank() OVER (PARTITION BY categoria ORDER BY puntos DESC NULLS LAST) AS place,
       CASE categoria WHEN 'Oro' THEN 10000 WHEN 'Plata' THEN 1000 WHEN 'Bronce' THEN 100 END - puntos
           AS points_to_next
FROM standings
QUALIFY place <= 100
