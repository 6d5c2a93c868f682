SELECT 'airports' AS table_name, count(*) AS rows FROM airports_clean
UNION ALL SELECT 'flights', count(*) FROM flights_clean UNION ALL SELECT 'tickets', count(*) FROM tickets_clean
