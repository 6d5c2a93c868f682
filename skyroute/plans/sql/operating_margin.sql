SELECT round_trip_id, total_revenue, operating_profit,
  operating_profit / nullif(total_revenue, 0.0) AS operating_margin FROM route_summary_v
