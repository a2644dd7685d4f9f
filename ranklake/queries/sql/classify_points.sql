SELECT idpersona, processing_date, puntos, $tier AS categoria FROM raw_players
