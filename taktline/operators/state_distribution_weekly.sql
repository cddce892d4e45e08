SELECT plant, station, week_start, CAST(week_start + 6 AS DATE) AS week_end, state,
       coalesce(sum(duration_min), 0) AS minutes, count(*) AS n_events
FROM (SELECT *, CAST(date_trunc('week', day) AS DATE) AS week_start FROM event) GROUP BY ALL
