SELECT * FROM loans_current
