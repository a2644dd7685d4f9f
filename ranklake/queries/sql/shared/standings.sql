standings AS (
    SELECT idpersona, apellidosnombre, puntos, equipovoleyplaya, processing_date
    FROM raw_players
    WHERE idpersona IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY idpersona
        ORDER BY processing_date DESC, puntos DESC NULLS LAST,
                 equipovoleyplaya DESC NULLS LAST, apellidosnombre DESC NULLS LAST) = 1
)
