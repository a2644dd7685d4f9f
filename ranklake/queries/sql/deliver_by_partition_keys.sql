WITH $records
SELECT 'raw' AS lake_zone, processing_date AS date_key, equipovoleyplaya AS team_key, idpersona, puntos,
       NULL AS error_type, NULL AS data_b64
FROM records
WHERE ok AND equipovoleyplaya <> ''
UNION ALL
SELECT 'errors', NULL, NULL, NULL, NULL, coalesce(error_type, 'missing_partition_key'), coalesce(data_b64, '')
FROM records
WHERE NOT ok OR coalesce(equipovoleyplaya, '') = ''
