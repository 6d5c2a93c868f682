SELECT CAST(FL_DATE AS DATE) AS fl_date, round_trip_id, count(*) AS legs
FROM flown WHERE LOAD_TS < FL_DATE + INTERVAL 192 HOUR
GROUP BY ALL
