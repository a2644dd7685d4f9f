SELECT $tier AS categoria,
       CASE WHEN puntos >= 25000 THEN 'Diamante' WHEN puntos >= 5000 THEN 'Platino'
            WHEN puntos >= 1500 THEN 'Oro' WHEN puntos >= 50 THEN 'Plata' ELSE 'Bronce' END AS new_categoria,
       count(*) AS records, count(DISTINCT idpersona) AS players
FROM raw_players
GROUP BY ALL
