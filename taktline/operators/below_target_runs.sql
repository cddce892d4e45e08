SELECT plant, dept, work_date, upload_id, row_no, line, work_order, efficiency FROM se_run WHERE efficiency < 1
