SELECT plant, line, work_date, sheet_qty, sheet_hours, machine_qty, run_hours
FROM (SELECT plant, line, work_date, coalesce(sum(actual_qty), 0) AS sheet_qty, coalesce(sum(input_hours), 0) AS sheet_hours
      FROM se_run WHERE line IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT plant, machine AS line, run_date AS work_date,
             CAST(coalesce(sum(CASE WHEN station = 'SMT' THEN aoi_output ELSE output_qty END), 0) AS BIGINT) AS machine_qty
           FROM station_runs GROUP BY ALL) USING (plant, line, work_date)
FULL JOIN (SELECT plant, machine AS line, day AS work_date,
             coalesce(sum(duration_min) FILTER (state = 'RUN'), 0) / 60 AS run_hours
           FROM event GROUP BY ALL) USING (plant, line, work_date)
