SELECT round_trip_id, on_time_arr_rate FROM route_summary_v
