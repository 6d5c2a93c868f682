SELECT CAST(year(FL_DATE) AS INTEGER) AS fl_year, CAST(quarter(FL_DATE) AS INTEGER) AS fl_quarter, count(*) AS legs
FROM flights_all_dates WHERE FL_DATE IS NOT NULL GROUP BY ALL
