SELECT coalesce(p.plant, a.plant) AS plant, coalesce(p.station, a.station) AS station,
       coalesce(p.machine, a.machine) AS machine, coalesce(p.day, a.day) AS day,
       p.target_qty, p.output, CAST(p.output AS DOUBLE) / nullif(p.target_qty, 0) AS performance,
       a.total_minutes, a.run_minutes, a.run_minutes / nullif(a.total_minutes, 0) AS run_share
FROM (SELECT plant, station, machine, run_date AS day,
             CAST(coalesce(sum(CAST(target_qty AS BIGINT)), 0) AS BIGINT) AS target_qty,
             CAST(coalesce(sum(CAST(CASE WHEN station = 'SMT' THEN aoi_output ELSE output_qty END AS BIGINT)), 0) AS BIGINT) AS output
      FROM station_runs GROUP BY ALL) p
FULL OUTER JOIN (
      SELECT plant, station, machine, day, coalesce(sum(duration_min), 0) AS total_minutes,
             coalesce(sum(duration_min) FILTER (WHERE state = 'RUN'), 0) AS run_minutes
      FROM event GROUP BY ALL) a
  ON p.plant = a.plant AND p.station = a.station AND p.machine = a.machine AND p.day = a.day
