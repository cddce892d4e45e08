SELECT d.plant, d.dept, d.work_date, coalesce(d.actual_qty, 0) AS summary_qty,
       coalesce(r.q, 0) AS runs_qty, coalesce(d.actual_qty, 0) - coalesce(r.q, 0) AS diff,
       coalesce(r.n, 0) AS n_runs
FROM daily d LEFT JOIN (SELECT plant, dept, work_date, sum(actual_qty) AS q, count(*) AS n FROM all_run GROUP BY ALL) r
  ON d.plant = r.plant AND d.dept = r.dept AND d.work_date = r.work_date
WHERE d.is_workday
