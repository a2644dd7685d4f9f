SELECT idpersona, apellidosnombre, puntos, equipovoleyplaya, processing_date FROM raw_players
