SELECT b.plant, b.work_date, b.upload_id, CAST(b.block_id AS INTEGER) AS block_id,
       n.setup_notes, n.repair_notes, n.staff_notes, n.equipment_notes
FROM assy_body b JOIN assy_notes n USING (upload_id, sheet, block_id)
WHERE b.pos = 1 AND b.work_date IS NOT NULL
