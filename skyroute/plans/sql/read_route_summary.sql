SELECT * FROM route_summary_v
