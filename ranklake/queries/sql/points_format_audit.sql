WITH entries AS (
    SELECT regexp_replace(points_text, '[0-9]', '9', 'g') AS shape, $written_points AS puntos
    FROM (SELECT puntos AS points_text FROM ranking_entries)
)
SELECT shape, count(*) AS entries, count(puntos) AS readable_entries,
       min(puntos) AS min_puntos, max(puntos) AS max_puntos,
       count(puntos) > 0 AND regexp_matches(shape, '(?s),(9{0,2}|9{4,})([^9]|$)|\..*,|\.999([^9]|$)') AS suspect
FROM entries
GROUP BY shape
