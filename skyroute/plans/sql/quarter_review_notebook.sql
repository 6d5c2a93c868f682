SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, round_trip_id) AS INTEGER) AS rank, round_trip_id, total_revenue
FROM (SELECT round_trip_id, coalesce(sum(itinerary_revenue), 0.0) AS total_revenue FROM rt_tickets GROUP BY round_trip_id)
ORDER BY total_revenue DESC, round_trip_id LIMIT 10
