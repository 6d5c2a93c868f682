SELECT ITIN_ID AS itin_id, round_trip_id, ITIN_FARE AS fare, q1 - 3 * (q3 - q1) AS lower_limit, q3 + 3 * (q3 - q1) AS upper_limit, itinerary_revenue AS revenue
FROM (SELECT DISTINCT ITIN_ID, round_trip_id, ITIN_FARE, itinerary_revenue FROM rt_tickets WHERE ITIN_FARE IS NOT NULL) sold
JOIN (SELECT round_trip_id, quantile_cont(ITIN_FARE, 0.25) AS q1, quantile_cont(ITIN_FARE, 0.75) AS q3
      FROM (SELECT DISTINCT ITIN_ID, round_trip_id, ITIN_FARE FROM rt_tickets WHERE ITIN_FARE IS NOT NULL) s GROUP BY round_trip_id) q
USING (round_trip_id)
WHERE ITIN_FARE < q1 - 3 * (q3 - q1) OR ITIN_FARE > q3 + 3 * (q3 - q1)
