SELECT plant, dept, work_date, upload_id, block_id, shift, line, work_order, model,
       CASE WHEN start_time IS NULL THEN '' WHEN start_time LIKE '1900%' THEN '00:00' WHEN length(start_time) = 5 THEN start_time ELSE left(start_time, greatest(length(start_time) - 3, 0)) END AS start_time, CASE WHEN end_time IS NULL THEN '' WHEN end_time LIKE '1900%' THEN '00:00' WHEN length(end_time) = 5 THEN end_time ELSE left(end_time, greatest(length(end_time) - 3, 0)) END AS end_time,
       actual_qty, input_hours, actual_uph, line_off, setup_notes, repair_notes, staff_notes,
       equipment_notes, CASE WHEN work_order LIKE '1%' THEN 'mass' WHEN work_order LIKE '3%' THEN 'trial' ELSE 'other' END AS order_class,
       setup_notes <> '' OR repair_notes <> '' AS problem
FROM assy_run
