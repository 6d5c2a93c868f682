SELECT source_table, code, count(*) AS uses
FROM (
  SELECT 'flights' AS source_table, upper(regexp_replace(t_ORIGIN, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS code
  FROM flights_all_dates WHERE FL_DATE >= TIMESTAMP '2019-01-01 00:00:00' AND FL_DATE < TIMESTAMP '2019-04-01 00:00:00'
  UNION ALL
  SELECT 'flights', upper(regexp_replace(t_DESTINATION, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
  FROM flights_all_dates WHERE FL_DATE >= TIMESTAMP '2019-01-01 00:00:00' AND FL_DATE < TIMESTAMP '2019-04-01 00:00:00'
  UNION ALL
  SELECT 'tickets', upper(regexp_replace(t_ORIGIN, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
  FROM tickets_all_periods WHERE YEAR = 2019 AND QUARTER = 1
  UNION ALL
  SELECT 'tickets', upper(regexp_replace(t_DESTINATION, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
  FROM tickets_all_periods WHERE YEAR = 2019 AND QUARTER = 1
) s
WHERE code IS NOT NULL
  AND code NOT IN (SELECT a.IATA_CODE FROM airports_clean a JOIN airports r USING (AIRPORT_ID)
                   WHERE r.IATA_CODE IS NOT NULL AND r.IATA_CODE NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))
GROUP BY ALL
