WITH day_side AS (SELECT * FROM center_day WHERE work_center <> ''),
order_side AS (
  SELECT plant, dept, work_center, post_date, sum(std_hours) AS std_hours, sum(act_hours) AS act_hours
  FROM labor_order WHERE work_center <> '' GROUP BY ALL)
SELECT coalesce(d.plant, o.plant) AS plant, coalesce(d.dept, o.dept) AS dept,
       coalesce(d.work_center, o.work_center) AS work_center, coalesce(d.post_date, o.post_date) AS post_date,
       d.std_hours AS day_std_hours, d.act_hours AS day_act_hours,
       o.std_hours AS order_std_hours, o.act_hours AS order_act_hours,
       CASE WHEN o.plant IS NULL THEN 'no_orders' WHEN d.plant IS NULL THEN 'no_day'
            WHEN coalesce(d.std_hours, 0) = coalesce(o.std_hours, 0) AND coalesce(d.act_hours, 0) = coalesce(o.act_hours, 0)
              THEN 'equal' ELSE 'differs' END AS status
FROM day_side d FULL JOIN order_side o
  ON d.plant = o.plant AND d.dept = o.dept AND d.work_center = o.work_center AND d.post_date IS NOT DISTINCT FROM o.post_date
