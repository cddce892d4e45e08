SELECT plant, dept, month, category, hours, hours / nullif(total, 0) AS share
FROM (SELECT *, setup + down + process_hold + material_hold + loaned + idle + run AS total
      FROM (SELECT plant, dept, CAST(date_trunc('month', work_date) AS DATE) AS month, coalesce(sum(setup), 0) AS setup, coalesce(sum(down), 0) AS down, coalesce(sum(process_hold), 0) AS process_hold, coalesce(sum(material_hold), 0) AS material_hold, coalesce(sum(loaned), 0) AS loaned, coalesce(sum(idle), 0) AS idle, coalesce(sum(run), 0) AS run
            FROM budget WHERE is_workday GROUP BY ALL))
UNPIVOT (hours FOR category IN (setup, down, process_hold, material_hold, loaned, idle, run))
