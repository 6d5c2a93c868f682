SELECT r_OP_CARRIER AS OP_CARRIER, r_ORIGIN AS ORIGIN, r_DESTINATION AS DESTINATION,
  OP_CARRIER AS op_carrier_code, ORIGIN AS origin_code, DEST AS dest_code FROM flights_all_dates
