SELECT r_ROUNDTRIP AS ROUNDTRIP, ROUNDTRIP AS roundtrip_flag FROM tickets_all_periods
