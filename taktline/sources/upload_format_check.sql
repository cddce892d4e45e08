SELECT upload_id, file_name, ext,
       CASE ext WHEN 'csv' THEN 'csv' WHEN 'xlsx' THEN 'xlsx' WHEN 'json' THEN 'json' END AS format,
       ext IN ('csv', 'xlsx', 'json') AS accepted
FROM (SELECT upload_id, file_name,
             CASE WHEN strpos(file_name, '.') > 0
                  THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) ELSE '' END AS ext
      FROM workbooks)
