SELECT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, DEP_DELAY, ARR_DELAY,
  on_time_dep, on_time_arr, on_time_both FROM engineered
