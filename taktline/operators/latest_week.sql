SELECT plant, dept, month, week_start, week_end,
       strftime(week_start, '%Y-%m-%d') || ' ~ ' || strftime(week_end, '%Y-%m-%d') AS label
FROM (SELECT plant, dept, CAST(date_trunc('month', week_start) AS DATE) AS month,
             max(week_start) AS week_start, arg_max(week_end, week_start) AS week_end
      FROM week_range GROUP BY ALL)
