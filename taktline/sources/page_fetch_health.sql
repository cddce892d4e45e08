SELECT plant, kind, month, sum(n) AS n_pages, sum(ok) AS n_ok, sum(no_table) AS n_no_table,
       sum(failed) AS n_failed, count(*) AS n_queries, count(*) FILTER (WHERE n > 1) AS n_refetched
FROM (SELECT plant, kind, CAST(date_trunc('month', query_date) AS DATE) AS month,
             query_dept, query_center, query_date, count(*) AS n,
             count(*) FILTER (WHERE status = 200 AND html LIKE '%<table%') AS ok,
             count(*) FILTER (WHERE status = 200 AND coalesce(html NOT LIKE '%<table%', true)) AS no_table,
             count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed
      FROM labor_pages GROUP BY ALL)
GROUP BY ALL
