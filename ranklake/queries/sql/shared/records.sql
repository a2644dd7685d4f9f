unpacked AS (
    SELECT *,
           regexp_replace(data_b64, '[^A-Za-z0-9+/=]', '', 'g') AS symbols,
           length(symbols) % 4 = 0 AND regexp_full_match(symbols, '[^=]*={0,2}') AS is_base64,
           try(decode(from_base64(if(is_base64, symbols, NULL)))) AS payload,
           if(json_valid(payload), payload, NULL) AS document
    FROM stream_records
), records AS (
    SELECT sequence_no, recordid, partition_key, arrival_ts, data_b64, document,
           strftime(arrival_ts, '%Y-%m-%d') AS processing_date,
           document ->> '$.IdPersona' AS idpersona,
           document ->> '$.ApellidosNombre' AS apellidosnombre,
           document ->> '$.EquipoVoleyPlaya' AS equipovoleyplaya,
           document ->> '$.Puntos' AS points_text,
           $written_points AS puntos,
           CASE WHEN data_b64 IS NULL THEN 'missing_data'
                WHEN NOT is_base64 THEN 'bad_base64'
                WHEN payload IS NULL THEN 'bad_utf8'
                WHEN document IS NULL THEN 'bad_json'
                WHEN json_type(document) <> 'OBJECT' THEN 'not_object' END AS decode_error,
           CASE WHEN decode_error IS NOT NULL THEN decode_error
                WHEN json_exists(document, '$.Puntos') AND puntos IS NULL THEN 'bad_points'
                WHEN recordid IS NULL THEN 'missing_record_id' END AS error_type,
           error_type IS NULL AS ok
    FROM unpacked
)
