SELECT *, 0.0 AS round_trips_to_breakeven FROM (SELECT *, coalesce(operating_profit / nullif(CAST(completed_round_trips AS DOUBLE), 0.0), 0.0) AS profit_per_round_trip FROM (SELECT CAST(row_number() OVER (ORDER BY score DESC, round_trip_id) AS INTEGER) AS rank, *
FROM (SELECT *, 0.5 * operating_profit_z + 0.3 * completed_round_trips_z + 0.2 * on_time_arr_rate_z AS score FROM (SELECT s.*,
  CASE WHEN m.sp > 0 THEN (s.operating_profit - m.mp) / m.sp ELSE 0.0 END AS operating_profit_z,
  CASE WHEN m.st > 0 THEN (s.completed_round_trips - m.mt) / m.st ELSE 0.0 END AS completed_round_trips_z,
  CASE WHEN m.so > 0 THEN (s.on_time_arr_rate - m.mo) / m.so ELSE 0.0 END AS on_time_arr_rate_z
FROM route_summary_v s CROSS JOIN (
  SELECT avg(operating_profit) AS mp, stddev_pop(operating_profit) AS sp,
    avg(completed_round_trips) AS mt, stddev_pop(completed_round_trips) AS st,
    avg(on_time_arr_rate) AS mo, stddev_pop(on_time_arr_rate) AS so FROM route_summary_v) m) z) sc ORDER BY score DESC, round_trip_id LIMIT 5) r) b
