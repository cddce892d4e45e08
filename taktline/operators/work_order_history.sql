SELECT work_order, min(work_date) AS first_date, max(work_date) AS last_date, count(*) AS n_runs,
       count(DISTINCT dept) AS n_depts, coalesce(sum(actual_qty), 0) AS actual_qty, CASE WHEN work_order LIKE '1%' THEN 'mass' WHEN work_order LIKE '3%' THEN 'trial' ELSE 'other' END AS order_class
FROM all_run WHERE work_order <> '' GROUP BY work_order
