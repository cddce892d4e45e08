SELECT plant, dept, work_date, upload_id, row_no, is_workday, target_uph, planned_hours, target_qty,
       actual_qty, efficiency, run_hours, setup_min, down_min, process_hold_min, material_hold_min,
       loaned_min, idle_min, line_off, inspect_scrap_qty, defect_qty, scrap_qty, defect_rate,
       first_pass_yield
FROM daily
