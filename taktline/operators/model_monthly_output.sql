SELECT coalesce(regexp_replace(model, '^\s+|\s+$', '', 'g'), '') AS model,
       CAST(date_trunc('month', work_date) AS DATE) AS month, count(*) AS n_runs,
       coalesce(sum(actual_qty), 0) AS actual_qty, count(DISTINCT plant) AS n_plants
FROM all_run GROUP BY ALL
