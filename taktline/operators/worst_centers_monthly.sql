SELECT plant, month, CAST(rk AS INTEGER) AS rank, dept, work_center, achievement
FROM (SELECT *, row_number() OVER (PARTITION BY plant, month ORDER BY achievement, dept, work_center) AS rk
      FROM (SELECT plant, dept, work_center, CAST(date_trunc('month', post_date) AS DATE) AS month,
                   CAST(sum(std_hours) AS DOUBLE) / nullif(CAST(sum(act_hours) AS DOUBLE), 0) AS achievement
            FROM labor_day GROUP BY ALL)
      WHERE achievement IS NOT NULL)
WHERE rk <= 3
