WITH runs AS (
  SELECT plant, machine, min(start_ts) AS start_ts, any_value(state) AS state, coalesce(sum(duration_min), 0) AS minutes
  FROM (SELECT *, count_if(prev IS DISTINCT FROM state)
                    OVER (PARTITION BY plant, machine ORDER BY start_ts, event_id ROWS UNBOUNDED PRECEDING) AS grp
        FROM (SELECT *, lag(state) OVER (PARTITION BY plant, machine ORDER BY start_ts, event_id) AS prev FROM event))
  GROUP BY plant, machine, grp),
monthly AS (SELECT *, CAST(date_trunc('month', start_ts) AS DATE) AS month FROM runs)
SELECT s.plant, s.machine, s.month, s.state AS cause, count(*) AS n_stops, sum(s.minutes) AS stop_min,
       avg(s.minutes) AS mean_stop_min, coalesce(any_value(r.run_min), 0) AS run_min,
       coalesce(any_value(r.run_min), 0) / count(*) AS run_min_per_stop
FROM monthly s LEFT JOIN (
  SELECT plant, machine, month, sum(minutes) AS run_min FROM monthly WHERE state = 'RUN' GROUP BY ALL) r
  USING (plant, machine, month)
WHERE s.state <> 'RUN'
GROUP BY s.plant, s.machine, s.month, s.state
