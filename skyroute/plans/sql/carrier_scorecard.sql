SELECT OP_CARRIER AS op_carrier, count(*) AS legs, count(*) FILTER (WHERE CANCELLED = 0) AS flown_legs,
  count(*) FILTER (WHERE CANCELLED = 0) / count(*) AS completion_factor,
  count(*) FILTER (WHERE CANCELLED = 0 AND DEP_DELAY <= 0) / nullif(count(*) FILTER (WHERE CANCELLED = 0), 0) AS on_time_dep_rate,
  count(*) FILTER (WHERE CANCELLED = 0 AND ARR_DELAY <= 0) / nullif(count(*) FILTER (WHERE CANCELLED = 0), 0) AS on_time_arr_rate,
  avg(OCCUPANCY_RATE) FILTER (WHERE CANCELLED = 0) AS load_factor
FROM flights_clean GROUP BY OP_CARRIER
