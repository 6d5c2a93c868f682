SELECT coalesce(max(n) <= 1, false) AS one_to_one, CAST(max(n) AS DOUBLE) AS max_matches
FROM (SELECT coalesce(c.n, 0) AS n FROM (SELECT DISTINCT ORIGIN FROM flights_clean) l
      LEFT JOIN (SELECT IATA_CODE, count(*) AS n FROM airports_clean GROUP BY IATA_CODE) c ON l.ORIGIN = c.IATA_CODE) m
