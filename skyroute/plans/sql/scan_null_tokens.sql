SELECT * EXCLUDE (r_FL_DATE, r_OP_CARRIER, r_ORIGIN, r_DESTINATION, r_DEP_DELAY, r_ARR_DELAY, r_DISTANCE, r_OCCUPANCY_RATE, r_CANCELLED) FROM flights_text
