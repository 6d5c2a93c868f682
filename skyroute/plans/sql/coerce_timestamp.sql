SELECT r_FL_DATE AS FL_DATE, FL_DATE AS fl_date_ts FROM flights_all_dates
