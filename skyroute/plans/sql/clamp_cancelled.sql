SELECT r_CANCELLED AS CANCELLED, CANCELLED AS cancelled_flag FROM flights_all_dates
