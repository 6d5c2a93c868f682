SELECT round_trip_id, completed_round_trips, total_revenue, on_time_arr_rate FROM route_summary_v
