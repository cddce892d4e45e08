SELECT run_id, plant, station, machine, run_date, work_order, output, performance,
       CASE WHEN work_order LIKE '1%' THEN 'mass' WHEN work_order LIKE '3%' THEN 'trial' ELSE 'other' END AS order_class, performance < 1 AS below_target
FROM (SELECT *, CAST(CASE WHEN station = 'SMT' THEN aoi_output ELSE output_qty END AS BIGINT) AS output,
        CASE WHEN station = 'OPT' THEN
               CASE WHEN coalesce(std_output, 0) = 0 THEN 0.0 ELSE CAST(CASE WHEN station = 'SMT' THEN aoi_output ELSE output_qty END AS BIGINT) / std_output END
             ELSE CAST(CASE WHEN station = 'SMT' THEN aoi_output ELSE output_qty END AS BIGINT) / nullif(target_qty, 0) END AS performance
      FROM station_runs)
