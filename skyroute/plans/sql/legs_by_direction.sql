SELECT round_trip_id, leg_dir, count(*) AS legs FROM flown GROUP BY round_trip_id, leg_dir
