SELECT idpersona, apellidosnombre, puntos, equipovoleyplaya, processing_date, observaciones,
       licencia.federacion AS federacion, len(torneos)::INT AS n_torneos, $tier AS categoria
FROM raw_players
