WITH spelled AS (
    SELECT spelling, $folded AS folded_name, count(*) AS records, sum(puntos) AS total
    FROM (SELECT equipovoleyplaya AS spelling, puntos FROM raw_players)
    GROUP BY spelling
)
SELECT spelling AS equipovoleyplaya, folded_name,
       first_value(spelling) OVER (PARTITION BY folded_name ORDER BY records DESC, spelling) AS canonical_name,
       records,
       count(*) OVER (PARTITION BY folded_name) AS spellings,
       sum(total) OVER (PARTITION BY folded_name) AS group_puntos
FROM spelled
WHERE folded_name <> ''
