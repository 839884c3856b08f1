SELECT * FROM {stored_hours} WHERE pm25 BETWEEN 0 AND 1000
