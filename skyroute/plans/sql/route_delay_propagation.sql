SELECT CAST(row_number() OVER (ORDER BY carried_min DESC, round_trip_id) AS INTEGER) AS rank, round_trip_id, handovers, arr_delay_min, carried_min,
  carried_min / nullif(arr_delay_min, 0) AS carried_share
FROM (
  SELECT least(ORIGIN, DEST) || '-' || greatest(ORIGIN, DEST) AS round_trip_id, count(*) AS handovers,
    sum(late_in) AS arr_delay_min, sum(least(late_in, late_out)) AS carried_min
  FROM (SELECT ORIGIN, DEST, greatest(date_diff('minute', SCHED_ARR, ACTUAL_ARR), 0) AS late_in,
          greatest(date_diff('minute', next_sched, next_actual), 0) AS late_out FROM handovers) late
  GROUP BY round_trip_id) routes
