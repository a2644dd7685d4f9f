WITH $standings
SELECT *, $tier AS categoria, rank() OVER (ORDER BY puntos DESC NULLS LAST) AS place FROM standings
