SELECT plant, dept, year, month, upload_id, uploaded_at,
       CAST(date_diff('day', last_day(make_date(year, month, 1)), CAST(uploaded_at AS DATE)) AS INTEGER) AS days_late
FROM cur
WHERE date_diff('day', last_day(make_date(year, month, 1)), CAST(uploaded_at AS DATE)) > 31
