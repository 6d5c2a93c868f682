SELECT round_trip_id, count(OCCUPANCY_RATE) AS occupancy_legs, avg(OCCUPANCY_RATE) AS load_factor FROM flown GROUP BY round_trip_id
