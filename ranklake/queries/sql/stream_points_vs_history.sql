WITH $records, $days
SELECT sequence_no, r.idpersona, r.puntos, h.processing_date AS previous_date, h.puntos AS previous_puntos,
       r.puntos - h.puntos AS points_change
FROM (FROM records WHERE ok) r
ASOF LEFT JOIN (FROM days WHERE puntos IS NOT NULL) h
    ON r.idpersona = h.idpersona AND r.processing_date > h.processing_date
