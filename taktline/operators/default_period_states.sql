SELECT period, plant, station, state, coalesce(sum(duration_min), 0) AS minutes, count(*) AS n_events
FROM (SELECT 'day' AS period, * FROM event WHERE day = DATE '2024-06-30'
      UNION ALL SELECT 'week', * FROM event WHERE day BETWEEN DATE '2024-06-24' AND DATE '2024-06-30'
      UNION ALL SELECT 'month', * FROM event WHERE day BETWEEN DATE '2024-07-01' AND DATE '2024-06-30')
GROUP BY ALL
