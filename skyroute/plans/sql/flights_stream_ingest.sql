SELECT * FROM flights_clean
