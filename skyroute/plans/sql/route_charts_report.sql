SELECT round_trip_id, on_time_arr_rate, operating_profit, completed_round_trips,
  round_trip_id IN (SELECT round_trip_id FROM route_summary_v
                    ORDER BY completed_round_trips DESC, round_trip_id LIMIT 10) AS in_busiest_top10,
  round_trip_id IN (SELECT round_trip_id FROM route_summary_v
                    ORDER BY operating_profit DESC, round_trip_id LIMIT 10) AS in_profit_top10
FROM route_summary_v
