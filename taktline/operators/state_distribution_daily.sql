SELECT plant, station, day, state, coalesce(sum(duration_min), 0) AS minutes, count(*) AS n_events
FROM event GROUP BY ALL
