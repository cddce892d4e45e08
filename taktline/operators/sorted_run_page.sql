SELECT position, plant, dept, work_date, upload_id, row_id, actual_qty
FROM (SELECT *, row_number() OVER (ORDER BY actual_qty DESC, plant, dept, work_date, upload_id, row_id) - 1 AS position
      FROM all_run)
WHERE position BETWEEN 150 AND 199
