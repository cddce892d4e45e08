SELECT b.plant, b.work_date, h.line, k.kind, coalesce(sum(k.minutes), 0) AS minutes,
       count(k.minutes) AS n_notes
FROM (SELECT *,
        [{'kind': 'setup', 'note': setup_note, 'time': setup_time},
         {'kind': 'repair', 'note': repair_note, 'time': repair_time},
         {'kind': 'staff', 'note': staff_note, 'time': staff_time},
         {'kind': 'equipment', 'note': equipment_note, 'time': equipment_time}] AS notes
      FROM assy_body WHERE work_date IS NOT NULL) b
JOIN (SELECT upload_id, sheet, block_id, line FROM assy_body WHERE pos = 1) h
  USING (upload_id, sheet, block_id),
LATERAL (SELECT u.n.kind AS kind,
                CASE WHEN u.n.note IS NOT NULL THEN
                  TRY_CAST(regexp_replace(trim(u.n.time), '^([+-]?\d+)\.\d*$', '\1') AS DOUBLE) END AS minutes
         FROM (SELECT unnest(b.notes) AS n) u) k
GROUP BY b.plant, b.work_date, h.line, k.kind
HAVING count(k.minutes) > 0
