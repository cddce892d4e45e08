SELECT plant, dept, work_center, first_date,
       CAST(row_number() OVER (PARTITION BY plant, dept ORDER BY first_date, work_center) AS INTEGER) AS center_order,
       series
FROM (SELECT plant, dept, work_center, min(post_date) AS first_date,
             list({'post_date': post_date, 'achievement': achievement} ORDER BY post_date) AS series
      FROM center_day GROUP BY ALL)
