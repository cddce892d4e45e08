SELECT plant, dept, work_date, week_start, target_qty, actual_qty, efficiency, utilization, scrap_qty,
  defect_rate, first_pass_yield,
  (CASE WHEN efficiency < 2 THEN round_even(CAST(efficiency AS DECIMAL(38,12)), 4)::DOUBLE
        ELSE round_even(CAST(efficiency AS DECIMAL(38,12)), 2)::DOUBLE END) < 1 AS below_target
FROM (
SELECT d.plant, d.dept, d.work_date, w.week_start, w.week_end,
  coalesce(d.target_qty, 0) AS target_qty, coalesce(d.actual_qty, 0) AS actual_qty,
  CASE WHEN d.dept = 'EOL' THEN coalesce(d.actual_qty / nullif(d.target_qty, 0), 0)
       ELSE coalesce(d.efficiency, 0) END AS efficiency,
  CASE WHEN d.dept = 'ASSY' THEN coalesce((d.planned_hours - (d.setup_min + d.down_min + d.process_hold_min
          + d.material_hold_min + d.loaned_min + d.idle_min) / 60) / nullif(d.planned_hours, 0), 0)
       ELSE coalesce(d.run_hours / nullif(d.planned_hours, 0), 0) END AS utilization,
  coalesce(d.scrap_qty, 0) AS scrap_qty, coalesce(d.defect_rate, 0) AS defect_rate,
  coalesce(d.first_pass_yield, 0) AS first_pass_yield
FROM daily d JOIN week_range w
  ON d.plant = w.plant AND d.dept = w.dept AND d.work_date BETWEEN w.week_start AND w.week_end
WHERE d.target_uph IS NOT NULL AND d.planned_hours IS NOT NULL)
