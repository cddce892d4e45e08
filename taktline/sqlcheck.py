"""Plain-SQL statements of what the reports return, used to test the
Spark jobs against an independent engine (DuckDB).

Each report with a SQL statement has a ``<name>.sql`` file beside the
module that computes it; the statements read the raw tables as views named
after them and may use the shared views below (current uploads, the daily
table, labor rows and cleaned runs without reason text).
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent

CURRENT_UPLOADS = """
cur AS (
  SELECT upload_id, plant, dept, year, month, uploaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY plant, dept, year, month
                                 ORDER BY uploaded_at DESC, upload_id DESC) AS rn
    FROM workbooks) WHERE rn = 1)"""

DAILY_ROWS = """
daily AS (
  SELECT c.plant, c.dept, try(make_date(c.year, c.month, CAST(s.day AS INTEGER))) AS work_date,
         s.upload_id, s.row_no, s.target_uph IS NOT NULL AS is_workday,
         nullif(s.target_uph, 'NaN'::DOUBLE) AS target_uph,
         nullif(s.planned_hours, 'NaN'::DOUBLE) AS planned_hours,
         nullif(s.target_qty, 'NaN'::DOUBLE) AS target_qty,
         nullif(s.actual_qty, 'NaN'::DOUBLE) AS actual_qty,
         nullif(s.efficiency, 'NaN'::DOUBLE) AS efficiency,
         nullif(s.run_hours, 'NaN'::DOUBLE) AS run_hours,
         nullif(s.setup_min, 'NaN'::DOUBLE) AS setup_min,
         nullif(s.down_min, 'NaN'::DOUBLE) AS down_min,
         nullif(s.process_hold_min, 'NaN'::DOUBLE) AS process_hold_min,
         nullif(s.material_hold_min, 'NaN'::DOUBLE) AS material_hold_min,
         nullif(s.loaned_min, 'NaN'::DOUBLE) AS loaned_min,
         nullif(s.idle_min, 'NaN'::DOUBLE) AS idle_min,
         nullif(s.line_off, 'NaN'::DOUBLE) AS line_off,
         nullif(s.inspect_scrap_qty, 'NaN'::DOUBLE) AS inspect_scrap_qty,
         nullif(s.defect_qty, 'NaN'::DOUBLE) AS defect_qty,
         nullif(s.scrap_qty, 'NaN'::DOUBLE) AS scrap_qty,
         nullif(s.defect_rate, 'NaN'::DOUBLE) AS defect_rate,
         nullif(s.first_pass_yield, 'NaN'::DOUBLE) AS first_pass_yield
  FROM summary_rows s JOIN cur c USING (upload_id)
  WHERE s.day IS NOT NULL AND s.day = floor(s.day)
    AND try(make_date(c.year, c.month, CAST(s.day AS INTEGER))) IS NOT NULL),
budget AS (
  SELECT plant, dept, work_date, is_workday,
         setup_min / 60 AS setup, down_min / 60 AS down, process_hold_min / 60 AS process_hold,
         material_hold_min / 60 AS material_hold, loaned_min / 60 AS loaned, idle_min / 60 AS idle,
         planned_hours - setup_min / 60 - down_min / 60 - process_hold_min / 60
           - material_hold_min / 60 - loaned_min / 60 - idle_min / 60 AS run
  FROM daily),
week_range AS (
  SELECT plant, dept, min(work_date) AS week_start, max(work_date) AS week_end,
         CAST(count(*) AS INTEGER) AS n_workdays
  FROM daily WHERE is_workday
  GROUP BY plant, dept, date_trunc('month', work_date), date_trunc('week', work_date))"""

LABOR_ROWS = r"""
latest_page AS (
  SELECT * FROM labor_pages WHERE status = 200 AND html LIKE '%<table%'
  QUALIFY row_number() OVER (PARTITION BY kind, plant, query_dept, query_center, query_date
                             ORDER BY fetched_at DESC, page_id DESC) = 1),
page_table AS (
  SELECT *,
    list_transform(regexp_extract_all(tbl, '(?is)<th\b[^>]*>(.*?)</th>', 1),
      lambda x: replace(replace(regexp_replace(regexp_replace(x, '<[^>]*>', '', 'g'),
                                          '^\s+|\s+$', '', 'g'), chr(13), ''), chr(10), '')) AS hdr,
    list_filter(list_transform(regexp_extract_all(tbl, '(?is)<tr\b[^>]*>(.*?)</tr>', 1),
      lambda r: list_transform(regexp_extract_all(r, '(?is)<td\b[^>]*>(.*?)</td>', 1),
        lambda x: replace(replace(regexp_replace(regexp_replace(x, '<[^>]*>', '', 'g'),
                                            '^\s+|\s+$', '', 'g'), chr(13), ''), chr(10), ''))),
      lambda r: len(r) > 0) AS body
  FROM (SELECT *, regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table>', 1) AS tbl FROM latest_page)),
page_row AS (
  SELECT page_id, kind, plant, query_dept, query_center, query_date,
         hdr[1:len(hdr) - 1] AS hdr, body[i][1:len(body[i]) - 1] AS cells
  FROM (SELECT *, unnest(range(1, len(body))) AS i FROM page_table)),
labor_day AS (
  SELECT plant, query_dept AS dept,
         try_strptime(cells[list_position(hdr, 'PostDate')], '%Y%m%d')::DATE AS post_date,
         regexp_replace(cells[list_position(hdr, 'WorkCenter')], '^\s+|\s+$', '', 'g') AS work_center,
         cells[list_position(hdr, 'WorkOrderType')] AS order_type,
         CAST(cells[list_position(hdr, 'StdManHour')] AS DECIMAL(18,4)) AS std_hours,
         CAST(cells[list_position(hdr, 'ActManHour')] AS DECIMAL(18,4)) AS act_hours,
         page_id
  FROM page_row WHERE kind = 'day'),
labor_order AS (
  SELECT plant, query_dept AS dept,
         regexp_replace(query_center, '^\s+|\s+$', '', 'g') AS work_center,
         try_strptime(cells[list_position(hdr, 'PostDate')], '%Y%m%d')::DATE AS post_date,
         cells[list_position(hdr, 'WorkOrder')] AS work_order,
         cells[list_position(hdr, 'ItemNo')] AS item_no,
         TRY_CAST(cells[list_position(hdr, 'OpSeq')] AS INTEGER) AS op_seq,
         TRY_CAST(cells[list_position(hdr, 'StdManHour')] AS DECIMAL(18,4)) AS std_hours,
         TRY_CAST(cells[list_position(hdr, 'ActManHour')] AS DECIMAL(18,4)) AS act_hours,
         page_id
  FROM page_row WHERE kind = 'order'),
center_day AS (
  SELECT plant, dept, post_date, work_center, sum(std_hours) AS std_hours,
         sum(act_hours) AS act_hours,
         CAST(sum(std_hours) AS DOUBLE) / nullif(CAST(sum(act_hours) AS DOUBLE), 0) AS achievement
  FROM labor_day GROUP BY ALL)"""

RUN_ROWS = r"""
sheet_row AS (
  SELECT r.*, c.plant, c.dept, try(make_date(c.year, c.month, r.sheet)) AS work_date,
    CASE WHEN c.dept = 'EOL' AND r.row_no = 0 THEN 'subheader'
         WHEN (r.shift IS NULL AND r.line IS NULL)
              OR (c.dept = 'SMT' AND r.line IS NULL AND r.work_order IS NULL) THEN 'blank'
         WHEN r.shift IS NOT DISTINCT FROM '班別'
              AND r.line IS NOT DISTINCT FROM (CASE c.dept WHEN 'SMT' THEN '線別' ELSE '機台編號' END)
              THEN 'header'
         WHEN c.dept = 'SMT' AND r.line IS NOT DISTINCT FROM '公式' THEN 'formula'
         WHEN r.actual_qty IS NULL OR r.actual_qty = 0 THEN 'no_output'
         ELSE 'kept' END AS fate,
    CASE WHEN c.dept = 'EOL' AND r.row_no = 0 THEN 'subheader'
         WHEN (r.shift IS NULL AND r.line IS NULL)
              OR (c.dept = 'SMT' AND r.line IS NULL AND r.work_order IS NULL) THEN 'blank'
         WHEN r.shift IS NOT DISTINCT FROM '班別' AND r.line IN ('線別', '機台編號') THEN 'header'
         WHEN c.dept = 'SMT' AND r.line IS NOT DISTINCT FROM '公式' THEN 'formula'
         WHEN r.actual_qty IS NULL OR r.actual_qty = 0 THEN 'no_output'
         ELSE 'kept' END AS account
  FROM run_rows r JOIN cur c USING (upload_id) WHERE c.dept IN ('SMT', 'EOL')),
se_run AS (
  SELECT plant, dept, work_date, upload_id, row_no, shift, line, model,
    coalesce(CASE dept
      WHEN 'SMT' THEN regexp_replace(regexp_replace(work_order, '^[''"]+', ''), '\.0$', '')
      ELSE regexp_replace(regexp_replace(work_order, '^[''"]', ''), '\.0$', '') END, '') AS work_order,
    CASE WHEN actual_qty < 2 THEN round_even(CAST(actual_qty AS DECIMAL(38,12)), 4)::DOUBLE
         ELSE round_even(CAST(actual_qty AS DECIMAL(38,12)), 2)::DOUBLE END AS actual_qty,
    CASE WHEN input_hours < 2 THEN round_even(CAST(input_hours AS DECIMAL(38,12)), 4)::DOUBLE
         ELSE round_even(CAST(input_hours AS DECIMAL(38,12)), 2)::DOUBLE END AS input_hours,
    CASE WHEN actual_uph < 2 THEN round_even(CAST(actual_uph AS DECIMAL(38,12)), 4)::DOUBLE
         ELSE round_even(CAST(actual_uph AS DECIMAL(38,12)), 2)::DOUBLE END AS actual_uph,
    CASE WHEN efficiency < 2 THEN round_even(CAST(efficiency AS DECIMAL(38,12)), 4)::DOUBLE
         ELSE round_even(CAST(efficiency AS DECIMAL(38,12)), 2)::DOUBLE END AS efficiency
  FROM sheet_row WHERE fate = 'kept' AND work_date IS NOT NULL),
assy_row AS (
  SELECT a.*, c.plant, c.year, c.month,
         row_number() OVER (PARTITION BY a.upload_id, a.sheet ORDER BY a.row_no) - 1 AS i
  FROM assy_rows a JOIN cur c USING (upload_id)
  WHERE c.dept = 'ASSY'
    AND NOT (a.shift IS NOT DISTINCT FROM '班別' AND a.line IS NOT DISTINCT FROM '線別')),
assy_block AS (
  SELECT *, last_value(CASE WHEN shift IS NOT NULL THEN i // 6 + 1 END IGNORE NULLS)
              OVER (PARTITION BY upload_id, sheet ORDER BY row_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_id
  FROM assy_row),
assy_body AS (
  SELECT *, try(make_date(year, month, sheet)) AS work_date,
    row_number() OVER (PARTITION BY upload_id, sheet, block_id ORDER BY i) AS pos
  FROM assy_block WHERE i <> 0 AND block_id IS NOT NULL),
assy_notes AS (
  SELECT upload_id, sheet, block_id,
    coalesce(string_agg(CASE WHEN setup_note IS NOT NULL AND setup_time IS NOT NULL THEN
      setup_note || ' : ' || regexp_replace(trim(setup_time), '^([+-]?\d+)\.\d*$', '\1') END, ', ' ORDER BY i), '') AS setup_notes,
    coalesce(string_agg(CASE WHEN repair_note IS NOT NULL AND repair_time IS NOT NULL THEN
      repair_note || ' : ' || regexp_replace(trim(repair_time), '^([+-]?\d+)\.\d*$', '\1') END, ', ' ORDER BY i), '') AS repair_notes,
    coalesce(string_agg(CASE WHEN staff_note IS NOT NULL AND staff_time IS NOT NULL THEN
      staff_note || ' : ' || regexp_replace(trim(staff_time), '^([+-]?\d+)\.\d*$', '\1') END, ', ' ORDER BY i), '') AS staff_notes,
    coalesce(string_agg(CASE WHEN equipment_note IS NOT NULL AND equipment_time IS NOT NULL THEN
      equipment_note || ' : ' || regexp_replace(trim(equipment_time), '^([+-]?\d+)\.\d*$', '\1') END, ', ' ORDER BY i), '') AS equipment_notes
  FROM assy_body GROUP BY upload_id, sheet, block_id),
assy_run AS (
  SELECT h.plant, 'ASSY' AS dept, h.work_date, h.upload_id, CAST(h.block_id AS INTEGER) AS block_id,
    h.shift, h.line,
    coalesce(regexp_replace(regexp_replace(h.work_order, '[''"]', '', 'g'), '^([+-]?\d+)\.\d*$', '\1'), '') AS work_order,
    h.model, h.start_time, h.end_time,
    CASE WHEN h.actual_qty < 2 THEN round_even(CAST(h.actual_qty AS DECIMAL(38,12)), 4)::DOUBLE
         ELSE round_even(CAST(h.actual_qty AS DECIMAL(38,12)), 2)::DOUBLE END AS actual_qty,
    CASE WHEN h.input_hours < 2 THEN round_even(CAST(h.input_hours AS DECIMAL(38,12)), 4)::DOUBLE
         ELSE round_even(CAST(h.input_hours AS DECIMAL(38,12)), 2)::DOUBLE END AS input_hours,
    CASE WHEN h.actual_uph < 2 THEN round_even(CAST(h.actual_uph AS DECIMAL(38,12)), 4)::DOUBLE
         ELSE round_even(CAST(h.actual_uph AS DECIMAL(38,12)), 2)::DOUBLE END AS actual_uph,
    CASE WHEN h.line_off < 2 THEN round_even(CAST(h.line_off AS DECIMAL(38,12)), 4)::DOUBLE
         ELSE round_even(CAST(h.line_off AS DECIMAL(38,12)), 2)::DOUBLE END AS line_off,
    n.setup_notes, n.repair_notes, n.staff_notes, n.equipment_notes
  FROM assy_body h JOIN assy_notes n USING (upload_id, sheet, block_id)
  WHERE h.pos = 1 AND h.actual_qty IS NOT NULL AND h.actual_qty <> 0 AND h.work_date IS NOT NULL),
all_run AS (
  SELECT plant, dept, work_date, upload_id, row_no AS row_id, row_no, CAST(NULL AS INTEGER) AS block_id,
         shift, line, work_order, model, actual_qty, input_hours
  FROM se_run
  UNION ALL
  SELECT plant, dept, work_date, upload_id, block_id, NULL, block_id, shift, line, work_order,
         model, actual_qty, input_hours
  FROM assy_run)"""

MACHINE_EVENTS = """
event AS (
  SELECT event_id, plant, station, machine, upper(trim(state)) AS state, work_order, start_ts,
         duration_min, arrival_ts, CAST(start_ts AS DATE) AS day
  FROM (SELECT * FROM machine_states QUALIFY row_number() OVER (PARTITION BY event_id) = 1))"""

ORDER_CLASS = "CASE WHEN {0} LIKE '1%' THEN 'mass' WHEN {0} LIKE '3%' THEN 'trial' ELSE 'other' END"

_PRELUDE = "WITH " + ",".join([CURRENT_UPLOADS, DAILY_ROWS, LABOR_ROWS, RUN_ROWS, MACHINE_EVENTS])


def load_sql() -> dict[str, str]:
    """Every report's SQL statement, keyed by report name."""
    out = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        body = path.read_text(encoding="utf-8").strip().rstrip(";")
        out[path.stem] = _PRELUDE + "\nSELECT * FROM (\n" + body + "\n)"
    return out
