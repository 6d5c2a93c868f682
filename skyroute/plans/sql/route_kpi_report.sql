SELECT s.*, c.completion_factor, l.load_factor, s.operating_profit / nullif(s.total_revenue, 0.0) AS operating_margin
FROM route_summary_v s
LEFT JOIN (SELECT round_trip_id, count(*) FILTER (WHERE CANCELLED = 0) / count(*) AS completion_factor FROM engineered GROUP BY round_trip_id) c USING (round_trip_id)
LEFT JOIN (SELECT round_trip_id, avg(OCCUPANCY_RATE) AS load_factor FROM flown GROUP BY round_trip_id) l USING (round_trip_id)
