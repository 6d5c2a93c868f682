SELECT r_ORIGIN AS ORIGIN, r_DESTINATION AS DESTINATION, ORIGIN || '>' || DEST AS leg_dir FROM flights_all_dates
