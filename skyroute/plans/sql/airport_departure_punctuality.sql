SELECT ORIGIN AS origin, count(*) AS departures,
  count(*) FILTER (WHERE DEP_DELAY <= 0) / count(*) AS on_time_dep_rate, avg(DEP_DELAY) AS avg_dep_delay
FROM flown GROUP BY ORIGIN
