SELECT round_trip_id, count(*) AS legs, count(*) FILTER (WHERE CANCELLED = 0) AS flown_legs,
  count(*) FILTER (WHERE CANCELLED = 0) / count(*) AS completion_factor FROM engineered GROUP BY round_trip_id
