SELECT r.plant, r.dept, r.work_date, r.upload_id, r.row_id, r.line, r.work_order,
       CASE WHEN r.work_order LIKE '1%' THEN 'mass' WHEN r.work_order LIKE '3%' THEN 'trial' ELSE 'other' END AS order_class, r.actual_qty
FROM all_run r JOIN (
  SELECT plant, dept, arg_max(work_date, row_no) AS work_date FROM daily WHERE is_workday
  GROUP BY plant, dept, date_trunc('month', work_date)) d
  ON r.plant = d.plant AND r.dept = d.dept AND r.work_date = d.work_date
