SELECT idpersona, points_text, $decimal_points AS puntos
FROM (SELECT idpersona, puntos AS points_text FROM ranking_entries)
