days AS (
    SELECT idpersona, processing_date, puntos, equipovoleyplaya
    FROM raw_players
    WHERE idpersona IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY idpersona, processing_date
        ORDER BY puntos DESC NULLS LAST, equipovoleyplaya DESC NULLS LAST) = 1
)
