WITH $records
SELECT processing_date, idpersona, apellidosnombre, puntos, equipovoleyplaya FROM records WHERE ok
