trim(regexp_replace(lower(strip_accents(spelling)), '[\s\v]+', ' ', 'g'), ' ')
