SELECT ITIN_ID, t_YEAR AS YEAR, t_QUARTER AS QUARTER, t_ORIGIN AS ORIGIN, t_DESTINATION AS DESTINATION,
  YEAR AS year_num, QUARTER AS quarter_num
FROM tickets_all_periods WHERE YEAR = 2019 AND QUARTER = 1
