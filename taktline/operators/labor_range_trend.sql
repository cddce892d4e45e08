SELECT plant, dept, work_center, post_date, achievement FROM center_day
WHERE post_date BETWEEN DATE '2023-06-15' AND DATE '2023-08-20'
