SELECT plant, dept, post_date, work_center, CAST(std_hours AS DECIMAL(18,4)) AS std_hours,
       CAST(act_hours AS DECIMAL(18,4)) AS act_hours, achievement FROM center_day
WHERE work_center <> ''
