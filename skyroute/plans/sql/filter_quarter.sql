SELECT t_FL_DATE AS FL_DATE, t_OP_CARRIER AS OP_CARRIER, t_OP_CARRIER_FL_NUM AS OP_CARRIER_FL_NUM,
  t_ORIGIN AS ORIGIN, t_DESTINATION AS DESTINATION, LOAD_TS, FL_DATE AS fl_date_ts
FROM flights_all_dates
WHERE FL_DATE >= TIMESTAMP '2019-01-01 00:00:00' AND FL_DATE < TIMESTAMP '2019-04-01 00:00:00'
