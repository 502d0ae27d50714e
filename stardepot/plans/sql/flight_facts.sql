SELECT * EXCLUDE (year, month) FROM fact
