SELECT * FROM labor_order
