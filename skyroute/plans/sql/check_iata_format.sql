SELECT IATA_CODE AS value, 'bad_iata' AS issue FROM airports_clean
WHERE NOT regexp_full_match(upper(coalesce(IATA_CODE, '')), '[A-Z]{3}')
