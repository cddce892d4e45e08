SELECT upload_id, plant, dept, CASE WHEN account = 'kept' AND work_date IS NULL THEN 'invalid_date' ELSE account END AS reason,
       count(*) AS n_rows
FROM sheet_row GROUP BY ALL
