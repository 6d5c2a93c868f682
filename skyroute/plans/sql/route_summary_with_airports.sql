SELECT s.*, split_part(s.round_trip_id, '-', 1) AS code_a,
  substr(s.round_trip_id, length(split_part(s.round_trip_id, '-', 1)) + 2) AS code_b,
  a.airport AS airport_a, a.city AS city_a, b.airport AS airport_b, b.city AS city_b
FROM route_summary_v s
LEFT JOIN (SELECT IATA_CODE AS code, any_value(AIRPORT) AS airport, any_value(CITY) AS city FROM airports_clean
           WHERE TYPE <> 'closed' AND IATA_CODE <> 'NAN' GROUP BY IATA_CODE HAVING count(*) = 1) a
  ON a.code = split_part(s.round_trip_id, '-', 1)
LEFT JOIN (SELECT IATA_CODE AS code, any_value(AIRPORT) AS airport, any_value(CITY) AS city FROM airports_clean
           WHERE TYPE <> 'closed' AND IATA_CODE <> 'NAN' GROUP BY IATA_CODE HAVING count(*) = 1) b
  ON b.code = substr(s.round_trip_id, length(split_part(s.round_trip_id, '-', 1)) + 2)
