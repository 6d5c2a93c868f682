SELECT avg(operating_profit) AS operating_profit_mean, stddev_pop(operating_profit) AS operating_profit_std,
  avg(completed_round_trips) AS completed_round_trips_mean, stddev_pop(completed_round_trips) AS completed_round_trips_std,
  avg(on_time_arr_rate) AS on_time_arr_rate_mean, stddev_pop(on_time_arr_rate) AS on_time_arr_rate_std
FROM route_summary_v
