SELECT r_ORIGIN AS ORIGIN, r_DESTINATION AS DESTINATION, least(ORIGIN, DEST) || '-' || greatest(ORIGIN, DEST) AS round_trip_id FROM flights_all_dates
