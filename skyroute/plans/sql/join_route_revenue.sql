SELECT round_trip_id, completed_round_trips, total_revenue FROM route_summary_v
