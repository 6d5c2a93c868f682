-- Undirected reachability closure over flown legs without a 'NAN' endpoint; a node's component is
-- the smallest code it reaches.
SELECT code, component, component_size FROM (
  WITH RECURSIVE
    e AS (SELECT DISTINCT ORIGIN AS a, DEST AS b FROM flown WHERE ORIGIN <> 'NAN' AND DEST <> 'NAN'),
    und AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
    reach(code, other) AS (
      SELECT DISTINCT a, a FROM und
      UNION
      SELECT r.code, u.b FROM reach r JOIN und u ON u.a = r.other
    ),
    comp AS (SELECT code, min(other) AS component FROM reach GROUP BY code)
  SELECT code, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
) c
