SELECT DISTINCT ITIN_ID, ORIGIN, DEST, ROUNDTRIP, PASSENGERS, ITIN_FARE, LOAD_TS FROM tickets_clean
