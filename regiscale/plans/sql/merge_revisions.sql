SELECT * FROM revised
