SELECT plant, dept, work_date, CASE WHEN work_order LIKE '1%' THEN 'mass' WHEN work_order LIKE '3%' THEN 'trial' ELSE 'other' END AS order_class, count(*) AS n_runs, coalesce(sum(actual_qty), 0) AS actual_qty
FROM all_run GROUP BY ALL
