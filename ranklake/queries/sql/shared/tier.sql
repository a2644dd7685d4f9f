CASE WHEN puntos >= 10000 THEN 'Platino' WHEN puntos >= 1000 THEN 'Oro'
     WHEN puntos >= 100 THEN 'Plata' ELSE 'Bronce' END
