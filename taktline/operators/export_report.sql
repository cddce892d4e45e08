SELECT plant, dept, CAST(date_trunc('month', work_date) AS DATE) AS month,
       CASE WHEN work_order LIKE '1%' THEN 'mass' WHEN work_order LIKE '3%' THEN 'trial' ELSE 'other' END AS order_class,
       work_date, upload_id, row_no, block_id, line, work_order, actual_qty
FROM all_run
