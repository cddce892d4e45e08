SELECT plant, dept, work_center, post_date, work_order, page_id, achievement, mean, sd,
       (achievement - mean) / sd AS z
FROM (SELECT o.*, CAST(o.std_hours AS DOUBLE) / CAST(o.act_hours AS DOUBLE) AS achievement,
             avg(CAST(o.std_hours AS DOUBLE) / CAST(o.act_hours AS DOUBLE))
               OVER (PARTITION BY plant, dept, work_center) AS mean,
             stddev_samp(CAST(o.std_hours AS DOUBLE) / CAST(o.act_hours AS DOUBLE))
               OVER (PARTITION BY plant, dept, work_center) AS sd,
             count(*) OVER (PARTITION BY plant, dept, work_center) AS n
      FROM labor_order o
      WHERE o.std_hours IS NOT NULL AND o.act_hours IS NOT NULL AND o.act_hours <> 0)
WHERE n >= 20 AND sd > 0 AND abs((achievement - mean) / sd) > 3
