WITH $records
SELECT sequence_no, idpersona, apellidosnombre, puntos, equipovoleyplaya, processing_date, $tier AS categoria
FROM records
WHERE ok
