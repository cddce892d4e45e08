SELECT plant, dept, CAST(date_trunc('month', work_date) AS DATE) AS month, arg_max(work_date, row_no) AS work_date
FROM daily WHERE is_workday GROUP BY ALL
