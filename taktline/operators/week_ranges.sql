SELECT plant, dept, week_start, week_end,
       strftime(week_start, '%Y-%m-%d') || ' ~ ' || strftime(week_end, '%Y-%m-%d') AS label, n_workdays
FROM week_range
