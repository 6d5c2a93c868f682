SELECT * FROM tickets_clean
