SELECT round_trip_id, count(*) AS tickets, coalesce(sum(PASSENGERS), 0.0) AS passengers,
  sum(itinerary_revenue) / nullif(sum(PASSENGERS) FILTER (WHERE itinerary_revenue IS NOT NULL), 0.0) AS avg_fare
FROM rt_tickets GROUP BY round_trip_id
