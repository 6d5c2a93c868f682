SELECT round_trip_id, count(*) AS tickets, coalesce(sum(itinerary_revenue), 0.0) AS total_revenue
FROM rt_tickets WHERE round_trip_id NOT IN (SELECT round_trip_id FROM flown) GROUP BY round_trip_id
