SELECT plant, dept, work_center,
       CAST(unnest(generate_series(DATE '2023-02-27', DATE '2023-03-05', INTERVAL 1 DAY)) AS DATE) AS day
FROM (SELECT DISTINCT plant, dept, work_center FROM labor_day
      WHERE post_date BETWEEN DATE '2023-02-27' AND DATE '2023-03-05' AND work_center <> '')
