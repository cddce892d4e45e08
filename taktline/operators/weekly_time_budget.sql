SELECT w.plant, w.dept, w.week_start, w.week_end, u.category, coalesce(sum(u.hours), 0) AS hours
FROM week_range w
JOIN (SELECT plant, dept, work_date, setup, down, process_hold, material_hold, loaned, idle, run FROM budget)
     UNPIVOT INCLUDE NULLS (hours FOR category IN (setup, down, process_hold, material_hold, loaned, idle, run)) u
  ON u.plant = w.plant AND u.dept = w.dept AND u.work_date BETWEEN w.week_start AND w.week_end
GROUP BY ALL
