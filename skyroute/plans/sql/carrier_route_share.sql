SELECT round_trip_id, OP_CARRIER AS op_carrier, count(*) AS legs,
  count(*) / sum(count(*)) OVER (PARTITION BY round_trip_id) AS share
FROM flown GROUP BY round_trip_id, OP_CARRIER
