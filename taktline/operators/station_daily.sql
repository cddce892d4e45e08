SELECT plant, station, run_date, n_runs, target_qty, output,
       CAST(output AS DOUBLE) / nullif(target_qty, 0) AS efficiency
FROM (SELECT plant, station, run_date, count(*) AS n_runs,
             CAST(coalesce(sum(CAST(target_qty AS BIGINT)), 0) AS BIGINT) AS target_qty,
             CAST(coalesce(sum(CAST(CASE WHEN station = 'SMT' THEN aoi_output ELSE output_qty END AS BIGINT)), 0) AS BIGINT) AS output
      FROM station_runs GROUP BY ALL)
