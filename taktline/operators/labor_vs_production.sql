SELECT coalesce(p.plant, l.plant) AS plant, coalesce(p.dept, l.dept) AS dept,
       coalesce(p.month, l.month) AS month, p.efficiency, l.achievement
FROM (
SELECT plant, dept, CAST(date_trunc('month', work_date) AS DATE) AS month, count(*) AS n_workdays,
  coalesce(sum(target_qty), 0) AS target_qty, coalesce(sum(actual_qty), 0) AS actual_qty,
  coalesce(sum(planned_hours), 0) AS planned_hours, coalesce(sum(run_hours), 0) AS run_hours,
  coalesce(sum(actual_qty), 0) / nullif(coalesce(sum(target_qty), 0), 0) AS efficiency,
  coalesce(sum(run_hours), 0) / nullif(coalesce(sum(planned_hours), 0), 0) AS utilization
FROM daily WHERE is_workday GROUP BY ALL) p FULL OUTER JOIN (
  SELECT plant, dept, CAST(date_trunc('month', post_date) AS DATE) AS month,
         CAST(sum(std_hours) AS DOUBLE) / nullif(CAST(sum(act_hours) AS DOUBLE), 0) AS achievement
  FROM labor_day GROUP BY ALL) l
  ON p.plant = l.plant AND p.dept = l.dept AND p.month = l.month
