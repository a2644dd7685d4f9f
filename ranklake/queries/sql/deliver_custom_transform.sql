WITH $records, delivered AS (
    SELECT *, ok AND coalesce(idpersona, '') <> '' AS passed,
           list_distinct(list_append(json_keys(document), 'processing_date')) AS names
    FROM records
)
SELECT sequence_no, if(passed, 'Ok', 'ProcessingFailed') AS result,
       if(passed, idpersona, NULL) AS idpersona, if(passed, puntos, NULL) AS puntos,
       if(passed, array_to_string(list_sort(list_filter(names, lambda n: n <> 'ApellidosNombre')), ','), NULL)
           AS field_names
FROM delivered
