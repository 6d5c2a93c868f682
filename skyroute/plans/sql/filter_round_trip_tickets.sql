SELECT * FROM tickets_clean WHERE ROUNDTRIP = 1
