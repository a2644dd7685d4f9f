SELECT processing_date, count(*) AS records,
       count(*) - count(idpersona) AS null_ids,
       count(*) FILTER (NOT regexp_full_match(idpersona, '[1-9][0-9]*')) AS odd_ids,
       count(*) - count(apellidosnombre) AS null_names,
       count(*) - count(puntos) AS null_points,
       count(*) FILTER (puntos < 0) AS negative_points,
       count(*) FILTER (regexp_full_match(coalesce(equipovoleyplaya, ''), ' *')) AS blank_teams,
       count(DISTINCT idpersona) AS distinct_ids, count(DISTINCT equipovoleyplaya) AS distinct_teams,
       min(puntos) AS min_puntos, max(puntos) AS max_puntos
FROM raw_players
GROUP BY ALL
