SELECT * FROM engineered
