SELECT CAST(row_number() OVER (ORDER BY operating_profit DESC, round_trip_id) AS INTEGER) AS rank, *
FROM route_summary_v ORDER BY operating_profit DESC, round_trip_id LIMIT 10
