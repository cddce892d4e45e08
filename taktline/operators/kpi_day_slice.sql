SELECT plant, dept, work_date, is_workday, planned_hours, actual_qty FROM daily
WHERE work_date BETWEEN DATE '2023-03-27' AND DATE '2023-04-09'
