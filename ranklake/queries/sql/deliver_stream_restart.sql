WITH $records
SELECT processing_date, if(ok, 'raw', 'errors') AS lake_zone,
       count(*) AS records, sum(puntos) FILTER (ok) AS total_puntos
FROM records
GROUP BY ALL
