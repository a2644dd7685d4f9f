WITH named AS (
    SELECT idpersona, processing_date, apellidosnombre AS spelling, $folded AS name
    FROM raw_players
    WHERE idpersona IS NOT NULL AND name <> ''
), names AS (
    SELECT idpersona, name, count(*) AS uses FROM named GROUP BY ALL
), clashes AS (
    SELECT idpersona FROM named GROUP BY idpersona, processing_date HAVING count(DISTINCT name) > 1
)
SELECT idpersona, count(*) AS name_count, sum(uses)::BIGINT AS records,
       first(name ORDER BY uses DESC, name) AS main_name, max(uses) AS main_records,
       (SELECT count(*) FROM clashes WHERE clashes.idpersona = names.idpersona) AS clash_dates
FROM names
GROUP BY idpersona
HAVING count(*) > 1
