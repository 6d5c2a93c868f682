SELECT round_trip_id, fl_month, sum(legs) AS legs, min(legs) AS completed_round_trips
FROM (SELECT round_trip_id, CAST(month(FL_DATE) AS INTEGER) AS fl_month, leg_dir, count(*) AS legs
      FROM flown GROUP BY ALL) d GROUP BY round_trip_id, fl_month
