-- Column layout and types of the three cleaned tables, with NULL counts per column.
SELECT m.table_name, m.column_name, CAST(m.ordinal AS INTEGER) AS ordinal, m.dtype, CAST(n.null_count AS BIGINT) AS null_count
FROM (VALUES
  ('flights', 'FL_DATE', 1, 'timestamp_ntz'),
  ('flights', 'OP_CARRIER', 2, 'string'),
  ('flights', 'TAIL_NUM', 3, 'string'),
  ('flights', 'OP_CARRIER_FL_NUM', 4, 'string'),
  ('flights', 'ORIGIN_AIRPORT_ID', 5, 'bigint'),
  ('flights', 'ORIGIN', 6, 'string'),
  ('flights', 'ORIGIN_CITY_NAME', 7, 'string'),
  ('flights', 'DEST_AIRPORT_ID', 8, 'bigint'),
  ('flights', 'DEST', 9, 'string'),
  ('flights', 'DEST_CITY_NAME', 10, 'string'),
  ('flights', 'DEP_DELAY', 11, 'double'),
  ('flights', 'ARR_DELAY', 12, 'double'),
  ('flights', 'CANCELLED', 13, 'bigint'),
  ('flights', 'CRS_ELAPSED_TIME', 14, 'double'),
  ('flights', 'ACTUAL_ELAPSED_TIME', 15, 'double'),
  ('flights', 'AIR_TIME', 16, 'double'),
  ('flights', 'DISTANCE', 17, 'double'),
  ('flights', 'CARRIER_DELAY', 18, 'double'),
  ('flights', 'WEATHER_DELAY', 19, 'double'),
  ('flights', 'NAS_DELAY', 20, 'double'),
  ('flights', 'SECURITY_DELAY', 21, 'double'),
  ('flights', 'LATE_AIRCRAFT_DELAY', 22, 'double'),
  ('flights', 'OCCUPANCY_RATE', 23, 'double'),
  ('flights', 'LOAD_TS', 24, 'timestamp_ntz'),
  ('tickets', 'ITIN_ID', 1, 'bigint'),
  ('tickets', 'YEAR', 2, 'bigint'),
  ('tickets', 'QUARTER', 3, 'bigint'),
  ('tickets', 'ORIGIN', 4, 'string'),
  ('tickets', 'ORIGIN_COUNTRY', 5, 'string'),
  ('tickets', 'ORIGIN_STATE_ABR', 6, 'string'),
  ('tickets', 'ORIGIN_STATE_NM', 7, 'string'),
  ('tickets', 'ROUNDTRIP', 8, 'bigint'),
  ('tickets', 'REPORTING_CARRIER', 9, 'string'),
  ('tickets', 'PASSENGERS', 10, 'double'),
  ('tickets', 'ITIN_FARE', 11, 'double'),
  ('tickets', 'DISTANCE', 12, 'double'),
  ('tickets', 'DEST', 13, 'string'),
  ('tickets', 'LOAD_TS', 14, 'timestamp_ntz'),
  ('airports', 'AIRPORT_ID', 1, 'bigint'),
  ('airports', 'IDENT', 2, 'string'),
  ('airports', 'TYPE', 3, 'string'),
  ('airports', 'AIRPORT', 4, 'string'),
  ('airports', 'ELEVATION_FT', 5, 'string'),
  ('airports', 'CONTINENT', 6, 'string'),
  ('airports', 'COUNTRY', 7, 'string'),
  ('airports', 'STATE', 8, 'string'),
  ('airports', 'CITY', 9, 'string'),
  ('airports', 'IATA_CODE', 10, 'string'),
  ('airports', 'COORDINATES', 11, 'string')) m(table_name, column_name, ordinal, dtype)
JOIN (
  SELECT 'flights' AS table_name, "column" AS column_name, null_count
  FROM (UNPIVOT (SELECT count(*) FILTER (WHERE FL_DATE IS NULL) AS FL_DATE, count(*) FILTER (WHERE OP_CARRIER IS NULL) AS OP_CARRIER, count(*) FILTER (WHERE TAIL_NUM IS NULL) AS TAIL_NUM, count(*) FILTER (WHERE OP_CARRIER_FL_NUM IS NULL) AS OP_CARRIER_FL_NUM, count(*) FILTER (WHERE ORIGIN_AIRPORT_ID IS NULL) AS ORIGIN_AIRPORT_ID, count(*) FILTER (WHERE ORIGIN IS NULL) AS ORIGIN, count(*) FILTER (WHERE ORIGIN_CITY_NAME IS NULL) AS ORIGIN_CITY_NAME, count(*) FILTER (WHERE DEST_AIRPORT_ID IS NULL) AS DEST_AIRPORT_ID, count(*) FILTER (WHERE DEST IS NULL) AS DEST, count(*) FILTER (WHERE DEST_CITY_NAME IS NULL) AS DEST_CITY_NAME, count(*) FILTER (WHERE DEP_DELAY IS NULL) AS DEP_DELAY, count(*) FILTER (WHERE ARR_DELAY IS NULL) AS ARR_DELAY, count(*) FILTER (WHERE CANCELLED IS NULL) AS CANCELLED, count(*) FILTER (WHERE CRS_ELAPSED_TIME IS NULL) AS CRS_ELAPSED_TIME, count(*) FILTER (WHERE ACTUAL_ELAPSED_TIME IS NULL) AS ACTUAL_ELAPSED_TIME, count(*) FILTER (WHERE AIR_TIME IS NULL) AS AIR_TIME, count(*) FILTER (WHERE DISTANCE IS NULL) AS DISTANCE, count(*) FILTER (WHERE CARRIER_DELAY IS NULL) AS CARRIER_DELAY, count(*) FILTER (WHERE WEATHER_DELAY IS NULL) AS WEATHER_DELAY, count(*) FILTER (WHERE NAS_DELAY IS NULL) AS NAS_DELAY, count(*) FILTER (WHERE SECURITY_DELAY IS NULL) AS SECURITY_DELAY, count(*) FILTER (WHERE LATE_AIRCRAFT_DELAY IS NULL) AS LATE_AIRCRAFT_DELAY, count(*) FILTER (WHERE OCCUPANCY_RATE IS NULL) AS OCCUPANCY_RATE, count(*) FILTER (WHERE LOAD_TS IS NULL) AS LOAD_TS FROM flights_clean) ON COLUMNS(*) INTO NAME "column" VALUE null_count)
  UNION ALL
  SELECT 'tickets' AS table_name, "column" AS column_name, null_count
  FROM (UNPIVOT (SELECT count(*) FILTER (WHERE ITIN_ID IS NULL) AS ITIN_ID, count(*) FILTER (WHERE YEAR IS NULL) AS YEAR, count(*) FILTER (WHERE QUARTER IS NULL) AS QUARTER, count(*) FILTER (WHERE ORIGIN IS NULL) AS ORIGIN, count(*) FILTER (WHERE ORIGIN_COUNTRY IS NULL) AS ORIGIN_COUNTRY, count(*) FILTER (WHERE ORIGIN_STATE_ABR IS NULL) AS ORIGIN_STATE_ABR, count(*) FILTER (WHERE ORIGIN_STATE_NM IS NULL) AS ORIGIN_STATE_NM, count(*) FILTER (WHERE ROUNDTRIP IS NULL) AS ROUNDTRIP, count(*) FILTER (WHERE REPORTING_CARRIER IS NULL) AS REPORTING_CARRIER, count(*) FILTER (WHERE PASSENGERS IS NULL) AS PASSENGERS, count(*) FILTER (WHERE ITIN_FARE IS NULL) AS ITIN_FARE, count(*) FILTER (WHERE DISTANCE IS NULL) AS DISTANCE, count(*) FILTER (WHERE DEST IS NULL) AS DEST, count(*) FILTER (WHERE LOAD_TS IS NULL) AS LOAD_TS FROM tickets_clean) ON COLUMNS(*) INTO NAME "column" VALUE null_count)
  UNION ALL
  SELECT 'airports' AS table_name, "column" AS column_name, null_count
  FROM (UNPIVOT (SELECT count(*) FILTER (WHERE AIRPORT_ID IS NULL) AS AIRPORT_ID, count(*) FILTER (WHERE IDENT IS NULL) AS IDENT, count(*) FILTER (WHERE TYPE IS NULL) AS TYPE, count(*) FILTER (WHERE AIRPORT IS NULL) AS AIRPORT, count(*) FILTER (WHERE ELEVATION_FT IS NULL) AS ELEVATION_FT, count(*) FILTER (WHERE CONTINENT IS NULL) AS CONTINENT, count(*) FILTER (WHERE COUNTRY IS NULL) AS COUNTRY, count(*) FILTER (WHERE STATE IS NULL) AS STATE, count(*) FILTER (WHERE CITY IS NULL) AS CITY, count(*) FILTER (WHERE IATA_CODE IS NULL) AS IATA_CODE, count(*) FILTER (WHERE COORDINATES IS NULL) AS COORDINATES FROM airports_clean) ON COLUMNS(*) INTO NAME "column" VALUE null_count)
) n USING (table_name, column_name)
