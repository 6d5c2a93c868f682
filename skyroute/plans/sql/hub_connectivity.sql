SELECT code, count(reached) FILTER (WHERE direct) AS direct_destinations, count(reached) FILTER (WHERE one_stop) AS one_stop_destinations,
  count(reached) FILTER (WHERE one_stop AND NOT direct) AS new_destinations
FROM (
  SELECT code, reached, bool_or(direct) AS direct, bool_or(NOT direct) AS one_stop
  FROM (SELECT ORIGIN AS code, DEST AS reached, true AS direct FROM scheduled
        UNION ALL SELECT DEST, NULL, true FROM scheduled
        UNION ALL SELECT a.ORIGIN, b.DEST, false FROM scheduled a JOIN scheduled b
          ON a.DEST = b.ORIGIN AND b.DEST <> a.ORIGIN AND b.SCHED_DEP >= a.SCHED_ARR AND b.SCHED_ARR <= a.SCHED_DEP + INTERVAL 24 HOUR) pairs
  GROUP BY code, reached) reach
GROUP BY code
