SELECT plant, dept, work_date, efficiency, mean, sd, (efficiency - mean) / sd AS z
FROM (SELECT a.plant, a.dept, a.work_date, a.efficiency, count(b.efficiency) AS n,
             avg(b.efficiency) AS mean, stddev_samp(b.efficiency) AS sd
      FROM (SELECT * FROM daily WHERE is_workday AND efficiency IS NOT NULL) a
      LEFT JOIN (SELECT * FROM daily WHERE is_workday AND efficiency IS NOT NULL) b
        ON a.plant = b.plant AND a.dept = b.dept
       AND b.work_date >= a.work_date - 28 AND b.work_date < a.work_date
      GROUP BY a.plant, a.dept, a.work_date, a.efficiency)
WHERE n >= 10 AND sd > 0 AND abs((efficiency - mean) / sd) > 3
