SELECT * FROM bars
