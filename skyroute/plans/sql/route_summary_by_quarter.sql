SELECT t.fl_year, t.fl_quarter, t.round_trip_id, t.completed_round_trips, r.total_revenue, t.on_time_arr_rate,
  0.0 AS operating_cost, coalesce(r.total_revenue, 0.0) AS operating_profit
FROM (
  SELECT fl_year, fl_quarter, round_trip_id, min(legs) AS completed_round_trips, sum(ok) / sum(legs) AS on_time_arr_rate
  FROM (SELECT CAST(year(FL_DATE) AS BIGINT) AS fl_year, CAST(quarter(FL_DATE) AS BIGINT) AS fl_quarter,
          least(ORIGIN, DEST) || '-' || greatest(ORIGIN, DEST) AS round_trip_id, ORIGIN || '>' || DEST AS leg_dir,
          count(*) AS legs, count(*) FILTER (WHERE coalesce(ARR_DELAY <= 0, false)) AS ok
        FROM flights_all_dates WHERE FL_DATE IS NOT NULL AND CANCELLED = 0 GROUP BY ALL) d
  GROUP BY ALL) t
LEFT JOIN (
  SELECT YEAR AS fl_year, QUARTER AS fl_quarter, least(ORIGIN, DEST) || '-' || greatest(ORIGIN, DEST) AS round_trip_id,
    coalesce(sum(PASSENGERS * ITIN_FARE), 0.0) AS total_revenue
  FROM tickets_all_periods WHERE YEAR IS NOT NULL AND QUARTER IS NOT NULL AND ROUNDTRIP = 1 GROUP BY ALL) r
USING (fl_year, fl_quarter, round_trip_id)
