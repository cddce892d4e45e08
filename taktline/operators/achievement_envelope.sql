SELECT plant, dept, work_center, min(post_date) AS first_date, max(post_date) AS last_date, 1.0 AS target,
       least(min(achievement), 0.5) - 0.1 AS low, greatest(max(achievement), 1.5) + 0.1 AS high
FROM center_day WHERE post_date BETWEEN DATE '2023-06-15' AND DATE '2023-08-20' AND achievement IS NOT NULL
GROUP BY ALL
