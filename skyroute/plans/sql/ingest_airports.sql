SELECT * FROM airports_clean
