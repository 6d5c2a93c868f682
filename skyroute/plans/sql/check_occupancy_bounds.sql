SELECT OCCUPANCY_RATE AS value, 'occupancy_out_of_bounds' AS issue FROM flights_clean
WHERE OCCUPANCY_RATE < 0.0 OR OCCUPANCY_RATE > 1.2
