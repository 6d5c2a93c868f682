SELECT round_trip_id, count(*) FILTER (WHERE ARR_DELAY >= 15) AS delayed_legs,
  coalesce(sum(CARRIER_DELAY), 0.0) AS carrier_min, coalesce(sum(WEATHER_DELAY), 0.0) AS weather_min,
  coalesce(sum(NAS_DELAY), 0.0) AS nas_min, coalesce(sum(SECURITY_DELAY), 0.0) AS security_min,
  coalesce(sum(LATE_AIRCRAFT_DELAY), 0.0) AS late_aircraft_min
FROM flown GROUP BY round_trip_id
