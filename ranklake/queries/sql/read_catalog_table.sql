WITH $objects
SELECT document ->> '$.IdPersona' AS idpersona, document ->> '$.ApellidosNombre' AS apellidosnombre,
       document ->> '$.Puntos' AS puntos, document ->> '$.EquipoVoleyPlaya' AS equipovoleyplaya,
       processing_date
FROM objects
