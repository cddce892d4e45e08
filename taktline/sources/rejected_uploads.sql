SELECT upload_id, file_name, ext, CAST(NULL AS VARCHAR) AS format, false AS accepted
FROM (SELECT upload_id, file_name,
             CASE WHEN strpos(file_name, '.') > 0
                  THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) ELSE '' END AS ext
      FROM workbooks)
WHERE ext NOT IN ('csv', 'xlsx', 'json')
