SELECT plant, dept, work_center, min(post_date) AS first_date, max(post_date) AS last_date,
       count(DISTINCT post_date) AS n_days
FROM labor_day WHERE work_center <> '' GROUP BY ALL
