WITH grid AS (
  SELECT plant, dept, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT plant, min(make_date(year, month, 1)) AS first, max(make_date(year, month, 1)) AS last
        FROM workbooks GROUP BY plant), (VALUES ('SMT'), ('EOL'), ('ASSY')) d(dept)),
planned AS (
  SELECT plant, dept, work_date, bool_or(actual_qty IS NOT NULL) AS output FROM daily WHERE is_workday GROUP BY ALL),
ran AS (SELECT DISTINCT plant, dept, work_date FROM all_run),
worked AS (SELECT DISTINCT plant, dept, post_date AS work_date FROM labor_day),
counted AS (
  SELECT g.plant, g.dept, g.month,
    EXISTS (FROM workbooks w WHERE w.plant = g.plant AND w.dept = g.dept AND make_date(w.year, w.month, 1) = g.month) AS has_workbook,
    (SELECT count(*) FROM planned p WHERE p.plant = g.plant AND p.dept = g.dept AND date_trunc('month', p.work_date) = g.month) AS n_workdays,
    (SELECT count(*) FROM planned p WHERE p.plant = g.plant AND p.dept = g.dept AND date_trunc('month', p.work_date) = g.month
       AND NOT p.output) AS n_no_output,
    (SELECT count(*) FROM planned p ANTI JOIN ran USING (plant, dept, work_date)
       WHERE p.plant = g.plant AND p.dept = g.dept AND date_trunc('month', p.work_date) = g.month) AS n_no_runs,
    (SELECT count(*) FROM planned p ANTI JOIN worked USING (plant, dept, work_date)
       WHERE p.plant = g.plant AND p.dept = g.dept AND date_trunc('month', p.work_date) = g.month) AS n_no_labor,
    (SELECT count(*) FROM ran r ANTI JOIN planned USING (plant, dept, work_date)
       WHERE r.plant = g.plant AND r.dept = g.dept AND date_trunc('month', r.work_date) = g.month) AS n_unplanned
  FROM grid g)
SELECT *, n_workdays > 0 AND n_no_output + n_no_runs + n_no_labor + n_unplanned = 0 AS ready FROM counted
