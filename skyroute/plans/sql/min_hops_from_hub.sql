-- Breadth-first levels from the origin with the most flown departures (ties: smallest code),
-- along leg direction, legs with a 'NAN' endpoint ignored.
SELECT code, CAST(min(hops) AS INTEGER) AS hops FROM (
  WITH RECURSIVE
    e AS (SELECT DISTINCT ORIGIN AS a, DEST AS b FROM flown WHERE ORIGIN <> 'NAN' AND DEST <> 'NAN'),
    hub AS (SELECT ORIGIN AS code FROM flown WHERE ORIGIN <> 'NAN' AND DEST <> 'NAN'
            GROUP BY ORIGIN ORDER BY count(*) DESC, ORIGIN LIMIT 1),
    bfs(code, hops) AS (
      SELECT code, 0 FROM hub
      UNION
      SELECT e.b, bfs.hops + 1 FROM bfs JOIN e ON e.a = bfs.code WHERE bfs.hops < 1000
        AND e.b NOT IN (SELECT code FROM hub)
    )
  SELECT * FROM bfs
) b GROUP BY code
