WITH $days, steps AS (
    SELECT idpersona, $tier AS from_categoria,
           lead(from_categoria) OVER (PARTITION BY idpersona ORDER BY processing_date) AS to_categoria
    FROM days
)
SELECT from_categoria, to_categoria, count(*) AS transitions, count(DISTINCT idpersona) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY from_categoria) AS share
FROM steps
WHERE to_categoria IS NOT NULL
GROUP BY from_categoria, to_categoria
