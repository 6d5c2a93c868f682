SELECT r_YEAR AS YEAR, r_QUARTER AS QUARTER, YEAR AS year_num, QUARTER AS quarter_num FROM tickets_all_periods
