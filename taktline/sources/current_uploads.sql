SELECT c.plant, c.dept, c.year, c.month, c.upload_id, c.uploaded_at, n.n_uploads
FROM cur c JOIN (SELECT plant, dept, year, month, count(*) AS n_uploads FROM workbooks GROUP BY ALL) n
  ON c.plant = n.plant AND c.dept = n.dept AND c.year = n.year AND c.month = n.month
