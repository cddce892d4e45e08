SELECT plant, machine, min(start_ts) AS start_ts, any_value(state) AS state,
       max(start_ts + to_microseconds(CAST(round(duration_min * 60000000) AS BIGINT))) AS end_ts,
       count(*) AS n_events, coalesce(sum(duration_min), 0) AS minutes
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> state THEN 1 ELSE 0 END)
                  OVER (PARTITION BY plant, machine ORDER BY start_ts, event_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
      FROM (SELECT *, lag(state) OVER (PARTITION BY plant, machine ORDER BY start_ts, event_id) AS prev
            FROM event))
GROUP BY plant, machine, grp
