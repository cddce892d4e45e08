SELECT upload_id, sheet, row_no, CAST(i AS INTEGER) AS i,
       count(*) OVER (PARTITION BY upload_id, sheet, i // 6) > 1 AS merged
FROM assy_row WHERE shift IS NOT NULL
QUALIFY i % 6 <> 1
