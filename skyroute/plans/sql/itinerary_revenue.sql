SELECT ITIN_ID, ROUNDTRIP, PASSENGERS, ITIN_FARE, PASSENGERS * ITIN_FARE AS itinerary_revenue FROM tickets_clean
