SELECT r_DEP_DELAY AS DEP_DELAY, r_ARR_DELAY AS ARR_DELAY, r_DISTANCE AS DISTANCE, r_OCCUPANCY_RATE AS OCCUPANCY_RATE,
  DEP_DELAY AS dep_delay_num, ARR_DELAY AS arr_delay_num, DISTANCE AS distance_num, OCCUPANCY_RATE AS occupancy_rate_num
FROM flights_all_dates
