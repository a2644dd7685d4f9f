sum(puntos) AS total_puntos_equipo,
round(avg(puntos)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS media_puntos_equipo,
count(*) AS numero_jugadores
