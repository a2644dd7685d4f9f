SELECT idpersona, points_text, $written_points AS puntos, puntos IS NOT NULL AS readable
FROM (SELECT idpersona, puntos AS points_text FROM ranking_entries)
