SELECT round_trip_id, completed_round_trips FROM route_summary_v
