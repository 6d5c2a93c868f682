SELECT TAIL_NUM AS tail_num, CAST(run AS INTEGER) AS run, count(*) AS legs, min(SCHED_DEP) AS first_dep, max(SCHED_DEP) AS last_dep,
  first(ORIGIN ORDER BY SCHED_DEP, LEG_ID) AS from_code, last(DEST ORDER BY SCHED_DEP, LEG_ID) AS to_code
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY TAIL_NUM ORDER BY SCHED_DEP, LEG_ID) AS run
  FROM (SELECT *, CASE WHEN ORIGIN <> 'NAN' AND ORIGIN = lag(DEST) OVER (PARTITION BY TAIL_NUM ORDER BY SCHED_DEP, LEG_ID) THEN 0 ELSE 1 END AS starts
        FROM movements WHERE TAIL_NUM IS NOT NULL) marked) runs
GROUP BY ALL
