SELECT s.upload_id, s.row_no, c.plant, c.dept, c.year, c.month, s.day
FROM summary_rows s JOIN cur c USING (upload_id)
WHERE s.day IS NOT NULL
  AND (s.day <> floor(s.day) OR try(make_date(c.year, c.month, CAST(s.day AS INTEGER))) IS NULL)
