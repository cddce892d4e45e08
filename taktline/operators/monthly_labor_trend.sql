SELECT c.plant, c.dept, s.month, c.work_center, c.post_date, c.achievement
FROM center_day c JOIN (
  SELECT plant, dept, CAST(date_trunc('month', work_date) AS DATE) AS month,
         min(work_date) AS first_day, max(work_date) AS last_day
  FROM daily WHERE is_workday GROUP BY ALL) s
  ON c.plant = s.plant AND c.dept = s.dept AND c.post_date BETWEEN s.first_day AND s.last_day
