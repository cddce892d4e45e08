SELECT page_id, kind, plant, query_dept, query_center, query_date, status, fetched_at,
       CASE WHEN status IS NULL THEN 'failed' WHEN status <> 200 THEN 'http_error' ELSE 'no_table' END AS reason
FROM labor_pages
WHERE status IS NULL OR status <> 200 OR coalesce(html NOT LIKE '%<table%', true)
