,
-- The movement feed: typed legs that flew and were due to leave in 2019 Q1, each counted once.
null_tokens(tokens) AS (
  VALUES (['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'])
),
white_space(chars) AS (
  SELECT string_agg(chr(c), '') FROM unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]) t(c)
),
movements_text AS (
  SELECT LEG_ID,
    upper(trim(CASE WHEN NOT list_contains(tokens, OP_CARRIER) THEN OP_CARRIER END, chars)) AS OP_CARRIER,
    upper(trim(CASE WHEN NOT list_contains(tokens, TAIL_NUM) THEN TAIL_NUM END, chars)) AS TAIL_NUM,
    upper(trim(CASE WHEN NOT list_contains(tokens, ORIGIN) THEN ORIGIN END, chars)) AS ORIGIN,
    upper(trim(CASE WHEN NOT list_contains(tokens, DESTINATION) THEN DESTINATION END, chars)) AS DEST,
    trim(CASE WHEN NOT list_contains(tokens, CANCELLED) THEN CANCELLED END, chars) AS CANCELLED,
    SCHED_DEP, SCHED_ARR, ACTUAL_DEP, ACTUAL_ARR
  FROM leg_times, null_tokens, white_space
),
movements_typed AS (
  SELECT LEG_ID, coalesce(OP_CARRIER, 'NAN') AS OP_CARRIER, nullif(TAIL_NUM, '') AS TAIL_NUM,
    coalesce(ORIGIN, 'NAN') AS ORIGIN, coalesce(DEST, 'NAN') AS DEST,
    coalesce(CASE WHEN regexp_full_match(CANCELLED, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(CANCELLED AS DOUBLE) END, 0.0) < 1 AS flew,
    CASE WHEN regexp_full_match(SCHED_DEP, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(SCHED_DEP AS TIMESTAMP) END AS SCHED_DEP,
    CASE WHEN regexp_full_match(SCHED_ARR, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(SCHED_ARR AS TIMESTAMP) END AS SCHED_ARR,
    CASE WHEN regexp_full_match(ACTUAL_DEP, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(ACTUAL_DEP AS TIMESTAMP) END AS ACTUAL_DEP,
    CASE WHEN regexp_full_match(ACTUAL_ARR, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(ACTUAL_ARR AS TIMESTAMP) END AS ACTUAL_ARR
  FROM movements_text
),
movements AS (
  SELECT DISTINCT * EXCLUDE (flew) FROM movements_typed
  WHERE flew AND SCHED_DEP >= TIMESTAMP '2019-01-01 00:00:00' AND SCHED_DEP < TIMESTAMP '2019-04-01 00:00:00'
),
scheduled AS (
  SELECT * FROM movements WHERE SCHED_ARR >= SCHED_DEP AND ORIGIN <> 'NAN' AND DEST <> 'NAN' AND ORIGIN <> DEST
),
handovers AS (
  SELECT *, lead(LEG_ID) OVER day AS next_leg, lead(ORIGIN) OVER day AS next_origin, lead(SCHED_DEP) OVER day AS next_sched, lead(ACTUAL_DEP) OVER day AS next_actual
  FROM (SELECT * REPLACE (date_trunc('minute', SCHED_DEP) AS SCHED_DEP, date_trunc('minute', SCHED_ARR) AS SCHED_ARR,
          date_trunc('minute', ACTUAL_DEP) AS ACTUAL_DEP, date_trunc('minute', ACTUAL_ARR) AS ACTUAL_ARR)
        FROM movements WHERE TAIL_NUM IS NOT NULL AND SCHED_ARR IS NOT NULL AND ACTUAL_DEP IS NOT NULL AND ACTUAL_ARR IS NOT NULL)
  WINDOW day AS (PARTITION BY TAIL_NUM, CAST(SCHED_DEP AS DATE) ORDER BY SCHED_DEP, LEG_ID)
  QUALIFY next_leg IS NOT NULL
)
