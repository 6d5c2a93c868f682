SELECT a.DEST AS code, count(*) AS connections, count(*) FILTER (WHERE a.ACTUAL_ARR > b.ACTUAL_DEP) AS missed,
  count(*) FILTER (WHERE a.ACTUAL_ARR > b.ACTUAL_DEP) / count(*) AS missed_share
FROM (SELECT * FROM scheduled WHERE ACTUAL_DEP IS NOT NULL AND ACTUAL_ARR IS NOT NULL) a
JOIN (SELECT * FROM scheduled WHERE ACTUAL_DEP IS NOT NULL AND ACTUAL_ARR IS NOT NULL) b
  ON a.DEST = b.ORIGIN AND b.DEST <> a.ORIGIN
  AND b.SCHED_DEP BETWEEN a.SCHED_ARR + INTERVAL 30 MINUTE AND a.SCHED_ARR + INTERVAL 180 MINUTE
GROUP BY a.DEST
