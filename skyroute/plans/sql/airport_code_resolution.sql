SELECT code, uses, codes.airport_id, AIRPORT AS airport, CITY AS city, TYPE AS type, nullif(IATA_CODE, 'NAN') AS listed_code,
  CASE WHEN a.AIRPORT_ID IS NULL THEN 'unlisted' WHEN IATA_CODE = 'NAN' THEN 'no code' WHEN IATA_CODE = code THEN 'same' ELSE 'different' END AS status
FROM (
  SELECT code, CAST(sum(uses) AS BIGINT) AS uses, first(id ORDER BY id IS NULL, uses DESC, id) AS airport_id
  FROM (SELECT code, id, count(*) AS uses
        FROM (SELECT ORIGIN AS code, ORIGIN_AIRPORT_ID AS id FROM flights_clean UNION ALL SELECT DEST, DEST_AIRPORT_ID FROM flights_clean) ends
        WHERE code <> 'NAN' GROUP BY code, id) counted
  GROUP BY code) codes
LEFT JOIN airports_clean a ON a.AIRPORT_ID = codes.airport_id
