WITH $standings, counted AS (
    SELECT equipovoleyplaya,
           count(*) FILTER (categoria = 'Platino') AS platino, count(*) FILTER (categoria = 'Oro') AS oro,
           count(*) FILTER (categoria = 'Plata') AS plata, count(*) FILTER (categoria = 'Bronce') AS bronce,
           count(*) AS players
    FROM (SELECT equipovoleyplaya, $tier AS categoria FROM standings)
    WHERE equipovoleyplaya <> ''
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY platino DESC, oro DESC, plata DESC, bronce DESC) AS place FROM counted
