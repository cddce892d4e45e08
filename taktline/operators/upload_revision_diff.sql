WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY plant, dept, year, month
                               ORDER BY uploaded_at DESC, upload_id DESC) AS rk FROM workbooks),
pair AS (
  SELECT a.plant, a.dept, a.year, a.month, a.upload_id AS cur_id, b.upload_id AS prev_id
  FROM ranked a JOIN ranked b ON a.plant = b.plant AND a.dept = b.dept AND a.year = b.year
   AND a.month = b.month AND a.rk = 1 AND b.rk = 2),
side AS (
  SELECT p.plant, p.dept, s.upload_id = p.cur_id AS is_cur,
         try(make_date(p.year, p.month, CAST(s.day AS INTEGER))) AS work_date,
         s.actual_qty, s.planned_hours
  FROM pair p JOIN summary_rows s ON s.upload_id IN (p.cur_id, p.prev_id)
  WHERE s.day IS NOT NULL),
c AS (SELECT * FROM side WHERE is_cur AND work_date IS NOT NULL),
p AS (SELECT * FROM side WHERE NOT is_cur AND work_date IS NOT NULL)
SELECT coalesce(c.plant, p.plant) AS plant, coalesce(c.dept, p.dept) AS dept,
       coalesce(c.work_date, p.work_date) AS work_date,
       p.actual_qty AS prev_actual_qty, c.actual_qty AS cur_actual_qty,
       p.planned_hours AS prev_planned_hours, c.planned_hours AS cur_planned_hours
FROM c FULL OUTER JOIN p ON c.plant = p.plant AND c.dept = p.dept AND c.work_date = p.work_date
WHERE c.work_date IS NULL OR p.work_date IS NULL
   OR c.actual_qty IS DISTINCT FROM p.actual_qty OR c.planned_hours IS DISTINCT FROM p.planned_hours
