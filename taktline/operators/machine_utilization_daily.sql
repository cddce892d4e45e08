SELECT plant, station, machine, day, total_minutes, run_minutes, run_minutes / nullif(total_minutes, 0) AS utilization
FROM (SELECT plant, station, machine, day, coalesce(sum(duration_min), 0) AS total_minutes,
             coalesce(sum(duration_min) FILTER (WHERE state = 'RUN'), 0) AS run_minutes
      FROM event GROUP BY ALL)
