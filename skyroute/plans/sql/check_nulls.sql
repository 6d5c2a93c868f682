SELECT "column", 'nulls' AS issue, CAST("count" AS BIGINT) AS "count" FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE FL_DATE IS NULL) AS FL_DATE, count(*) FILTER (WHERE OP_CARRIER IS NULL) AS OP_CARRIER,
    count(*) FILTER (WHERE TAIL_NUM IS NULL) AS TAIL_NUM, count(*) FILTER (WHERE OP_CARRIER_FL_NUM IS NULL) AS OP_CARRIER_FL_NUM,
    count(*) FILTER (WHERE ORIGIN_AIRPORT_ID IS NULL) AS ORIGIN_AIRPORT_ID, count(*) FILTER (WHERE ORIGIN IS NULL) AS ORIGIN,
    count(*) FILTER (WHERE ORIGIN_CITY_NAME IS NULL) AS ORIGIN_CITY_NAME, count(*) FILTER (WHERE DEST_AIRPORT_ID IS NULL) AS DEST_AIRPORT_ID,
    count(*) FILTER (WHERE DEST IS NULL) AS DEST, count(*) FILTER (WHERE DEST_CITY_NAME IS NULL) AS DEST_CITY_NAME,
    count(*) FILTER (WHERE DEP_DELAY IS NULL) AS DEP_DELAY, count(*) FILTER (WHERE ARR_DELAY IS NULL) AS ARR_DELAY,
    count(*) FILTER (WHERE CANCELLED IS NULL) AS CANCELLED, count(*) FILTER (WHERE CRS_ELAPSED_TIME IS NULL) AS CRS_ELAPSED_TIME,
    count(*) FILTER (WHERE ACTUAL_ELAPSED_TIME IS NULL) AS ACTUAL_ELAPSED_TIME, count(*) FILTER (WHERE AIR_TIME IS NULL) AS AIR_TIME,
    count(*) FILTER (WHERE DISTANCE IS NULL) AS DISTANCE, count(*) FILTER (WHERE CARRIER_DELAY IS NULL) AS CARRIER_DELAY,
    count(*) FILTER (WHERE WEATHER_DELAY IS NULL) AS WEATHER_DELAY, count(*) FILTER (WHERE NAS_DELAY IS NULL) AS NAS_DELAY,
    count(*) FILTER (WHERE SECURITY_DELAY IS NULL) AS SECURITY_DELAY, count(*) FILTER (WHERE LATE_AIRCRAFT_DELAY IS NULL) AS LATE_AIRCRAFT_DELAY,
    count(*) FILTER (WHERE OCCUPANCY_RATE IS NULL) AS OCCUPANCY_RATE, count(*) FILTER (WHERE LOAD_TS IS NULL) AS LOAD_TS
    FROM flights_clean) ON COLUMNS(*) INTO NAME "column" VALUE "count")
WHERE "count" > 0
