, flown_quarters AS (
  SELECT CAST(year(FL_DATE) AS BIGINT) AS y, CAST(quarter(FL_DATE) AS BIGINT) AS q, OP_CARRIER,
    least(ORIGIN, DEST) || '-' || greatest(ORIGIN, DEST) AS round_trip_id, ORIGIN || '>' || DEST AS leg_dir, count(*) AS legs
  FROM flights_all_dates WHERE FL_DATE IS NOT NULL AND CANCELLED = 0 GROUP BY ALL
),
quarter_pairs AS (
  SELECT * FROM (SELECT y, q, lead(y) OVER (ORDER BY y, q) AS next_y, lead(q) OVER (ORDER BY y, q) AS next_q
                 FROM (SELECT DISTINCT y, q FROM flown_quarters) d) p WHERE next_y IS NOT NULL
),
changes AS (
  SELECT p.*, 'stopped' AS change, f.y AS flew_y, f.q AS flew_q, f.OP_CARRIER, f.round_trip_id, f.legs
  FROM quarter_pairs p JOIN flown_quarters f ON f.y = p.y AND f.q = p.q
  WHERE NOT EXISTS (SELECT 1 FROM flown_quarters o WHERE o.y = next_y AND o.q = next_q AND o.OP_CARRIER = f.OP_CARRIER AND o.round_trip_id = f.round_trip_id)
  UNION ALL
  SELECT p.*, 'started', f.y, f.q, f.OP_CARRIER, f.round_trip_id, f.legs
  FROM quarter_pairs p JOIN flown_quarters f ON f.y = next_y AND f.q = next_q
  WHERE NOT EXISTS (SELECT 1 FROM flown_quarters o WHERE o.y = p.y AND o.q = p.q AND o.OP_CARRIER = f.OP_CARRIER AND o.round_trip_id = f.round_trip_id)
)
SELECT c.y AS from_year, c.q AS from_quarter, next_y AS to_year, next_q AS to_quarter, OP_CARRIER AS op_carrier, round_trip_id, change,
  CAST(sum(c.legs) AS BIGINT) AS legs, any_value(completed_round_trips) AS completed_round_trips, any_value(total_revenue) AS total_revenue
FROM changes c
JOIN (SELECT y AS flew_y, q AS flew_q, round_trip_id, CAST(min(legs) AS BIGINT) AS completed_round_trips
      FROM (SELECT y, q, round_trip_id, leg_dir, sum(legs) AS legs FROM flown_quarters GROUP BY ALL) d GROUP BY ALL) t USING (flew_y, flew_q, round_trip_id)
LEFT JOIN (SELECT YEAR AS flew_y, QUARTER AS flew_q, least(ORIGIN, DEST) || '-' || greatest(ORIGIN, DEST) AS round_trip_id, coalesce(sum(PASSENGERS * ITIN_FARE), 0.0) AS total_revenue
           FROM tickets_all_periods WHERE ROUNDTRIP = 1 GROUP BY ALL) r USING (flew_y, flew_q, round_trip_id)
GROUP BY ALL
