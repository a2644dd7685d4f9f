WITH $standings, $records, $current_records, applied AS (
    SELECT idpersona, c.apellidosnombre, c.puntos, c.equipovoleyplaya, c.processing_date,
           if(s.processing_date IS NULL, 'inserted', 'updated') AS outcome
    FROM current_records c LEFT JOIN standings s USING (idpersona)
    WHERE s.processing_date IS NULL OR c.processing_date >= s.processing_date
)
FROM applied
UNION ALL
SELECT *, 'kept' FROM standings ANTI JOIN applied USING (idpersona)
