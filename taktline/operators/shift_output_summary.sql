SELECT plant, dept, work_date, coalesce(regexp_replace(shift, '^[\s　]+|[\s　]+$', '', 'g'), '') AS shift,
       count(*) AS n_runs, coalesce(sum(actual_qty), 0) AS actual_qty, coalesce(sum(input_hours), 0) AS input_hours
FROM all_run GROUP BY ALL
