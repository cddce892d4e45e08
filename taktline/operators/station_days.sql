WITH made AS (
  SELECT plant, station, run_date AS day, coalesce(sum(target_qty), 0) AS target_qty,
         coalesce(sum(CASE WHEN station = 'SMT' THEN aoi_output ELSE output_qty END), 0) AS output
  FROM station_runs GROUP BY ALL),
spent AS (
  SELECT plant, station, day, sum(duration_min) FILTER (state = 'RUN') / 60 AS run_hours,
         sum(duration_min) FILTER (state = 'HOLD_M') AS hold_min, sum(duration_min) FILTER (state = 'IDLE') AS idle_min
  FROM event GROUP BY ALL)
SELECT plant, station, day, CAST(date_trunc('week', day) AS DATE) AS week_start,
       strftime(date_trunc('week', day), '%Y-%m-%d') || ' ~ ' || strftime(date_trunc('week', day) + INTERVAL 6 DAY, '%Y-%m-%d') AS week_label,
       CAST(coalesce(target_qty, 0) AS BIGINT) AS target_qty, CAST(coalesce(output, 0) AS BIGINT) AS output,
       output / nullif(target_qty, 0) AS efficiency, output / nullif(target_qty, 0) < 1 AS below_target,
       coalesce(run_hours, 0) AS run_hours, coalesce(hold_min, 0) AS hold_min, coalesce(idle_min, 0) AS idle_min
FROM made FULL JOIN spent USING (plant, station, day)
