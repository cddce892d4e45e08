SELECT o.plant, o.dept, o.work_center, o.post_date, strftime(o.post_date, '%Y/%m/%d') AS post_date_text,
       o.work_order, o.std_hours, o.act_hours, CAST(o.std_hours AS DOUBLE) / CAST(o.act_hours AS DOUBLE) AS achievement,
       (o.std_hours - 0.90 * o.act_hours) * sign(o.act_hours) < 0 AS severe, o.page_id
FROM labor_order o
WHERE o.post_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  AND o.std_hours IS NOT NULL AND o.act_hours IS NOT NULL AND o.act_hours <> 0
  AND (o.std_hours - 0.95 * o.act_hours) * sign(o.act_hours) < 0
  AND (o.plant, o.dept, o.work_center) IN (
      SELECT (plant, dept, work_center) FROM labor_day
      WHERE post_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' AND work_center <> '')
