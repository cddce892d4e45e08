SELECT * FROM labor_day
