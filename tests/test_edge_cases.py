"""Hand-built rows for the cases the sample tables rarely hit.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from taktline.functions.reasons import display_reasons, has_reason, reason_entries
from taktline.functions.text import (adaptive_round, normalize_clock, strip_text,
                                     work_order_text)
from taktline.operators import assy, labor, stations, summary
from taktline.profiles import reason_template
from taktline.sources import labor_pages, uploads
from taktline.sources.tables import SCHEMAS, MissingColumnsError, conform


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clock_text(spark):
    got = _one(spark, normalize_clock,
               ["08:00:00", "08:00", "8:00", "1900-01-01 00:00:00", None, "(起)", "ab"])
    assert got == ["08:00", "08:00", "8", "00:00", "", "", ""]


def test_work_order_text_per_department(spark):
    values = ["''100012345678", "'300012345678.0", '"1000"', None, "3'00'01\"2.0", "12.7"]
    assert _one(spark, lambda c: work_order_text(c, "SMT"), values) == [
        "100012345678", "300012345678", "1000\"", "", "3'00'01\"2", "12.7"]
    assert _one(spark, lambda c: work_order_text(c, "EOL"), values) == [
        "'100012345678", "300012345678", '1000"', "", "3'00'01\"2", "12.7"]
    assert _one(spark, lambda c: work_order_text(c, "ASSY"), values) == [
        "100012345678", "300012345678", "1000", "", "300012", "12"]


def test_adaptive_round_half_even(spark):
    got = _one(spark, adaptive_round, [0.123456, 1.99995, 2.675, 2.665, -3.14159, 1.0, None], "double")
    assert got == [0.1235, 2.0, 2.68, 2.66, -3.1416, 1.0, None]


def test_strip_text_matches_python_strip(spark):
    values = ["　白班 　", "\xa0x ", " a b ", "", "\t\n"]
    assert _one(spark, strip_text, values) == [v.strip() for v in values]


SMT_TEMPLATE = reason_template("SMT")
EOL_TEMPLATE = reason_template("EOL")


def test_smt_reasons(spark):
    filled = SMT_TEMPLATE.replace("2.維修:", "2.維修:治具異常").replace(
        "3.製程異常:", "3.製程異常:換線1.5H")
    texts = [None, SMT_TEMPLATE + "  \n", "正常", filled,
             SMT_TEMPLATE + "收線\n第二行"]
    got = _one(spark, lambda c: display_reasons(c, "SMT"), texts)
    assert got == ["", "", "無異常", "維修:治具異常, 製程異常:換線",
                   "待料/.其他:收線"]
    problems = _one(spark, lambda c: has_reason(c, "SMT"), texts)
    assert problems == [False, False, False, True, True]


def test_eol_reasons_read_next_line_and_full_text(spark):
    text = "1. 維修:\n2. 製程:\n3. 待料:\n換線\n等待物料 約75分鐘\n4. 物料:\n缺料"
    # The display reading stops at a digit-dot on the text's own line; with
    # none there (and none after the last heading) nothing is shown.
    assert _one(spark, lambda c: display_reasons(c, "EOL"), [text]) == ["無異常"]
    next_line = "1. 維修:\n2. 製程:\n3. 待料:\n換線1.5H\n4. 物料:"
    assert _one(spark, lambda c: display_reasons(c, "EOL"), [next_line]) == ["待料:換線"]
    entries = _one(spark, lambda c: reason_entries(c, "EOL"), [text])[0]
    assert [(e["category"], e["reason"]) for e in entries] == [
        ("待料", "換線 等待物料 約75分鐘"), ("物料", "缺料")]
    # An untouched template carries no reason at all.
    assert _one(spark, lambda c: reason_entries(c, "EOL"), [EOL_TEMPLATE])[0] == []


def _assy_rows(spark, rows):
    schema = SCHEMAS["assy_rows"]
    full = []
    for r in rows:
        base = {f.name: None for f in schema.fields}
        base.update(upload_id=1, sheet=3)
        base.update(r)
        full.append(Row(**base))
    return spark.createDataFrame(full, schema)


def test_assy_blocks_merge_heads_and_carry_notes(spark):
    rows = [
        dict(row_no=0, line="(線別)", setup_note="未达成原因", setup_time="(分鐘)"),
        dict(row_no=1, setup_note="orphan", setup_time="5"),
        dict(row_no=2, shift="班別", line="線別"),           # repeated header, removed
        dict(row_no=3),
        dict(row_no=4),
        dict(row_no=5),
        dict(row_no=6),
        dict(row_no=7, shift="白班", line="A01", work_order="'100012345678.0", actual_qty=10.0,
             setup_note="換線", setup_time="15.0"),
        dict(row_no=8, repair_note="螺絲機", repair_time="7"),
        dict(row_no=9, shift="夜班", line="A02", actual_qty=5.0),   # same bucket: merged
        dict(row_no=10, staff_note="新人", staff_time=None),        # minutes missing
        dict(row_no=11, equipment_note="治具", equipment_time="3"),
        dict(row_no=12, setup_note="再換線", setup_time="2"),
    ]
    labelled = assy.label_blocks(_assy_rows(spark, rows).withColumns(
        {"plant": F.lit("P"), "year": F.lit(2024), "month": F.lit(1),
         "work_date": F.lit(dt.date(2024, 1, 3))}))
    blocks = {r.block_id: r for r in assy.collapse_blocks(labelled).collect()}
    # Positions after removing the header row: row_no 7 -> i=6 -> block 2,
    # row_no 9 -> i=8 -> block 2 again; row_no 1 (i=1) comes before any head.
    assert set(blocks) == {2}
    b = blocks[2]
    assert b.head.shift == "白班" and b.head.actual_qty == 10.0
    assert b.setup_notes == "換線 : 15, 再換線 : 2"
    assert b.repair_notes == "螺絲機 : 7"
    assert b.staff_notes == ""
    assert b.equipment_notes == "治具 : 3"


def test_assy_layout_check_flags_off_grid_heads(spark):
    rows = [dict(row_no=i) for i in range(13)]
    rows[1].update(shift="白班")     # i=1: on the grid
    rows[7].update(shift="白班")     # i=7: on the grid
    rows[9].update(shift="夜班")     # i=9: off the grid, same bucket as i=7
    rows[12].update(shift="夜班")    # i=12: off the grid, alone in its bucket
    wb = spark.createDataFrame([Row(upload_id=1, plant="P", dept="ASSY", year=2024, month=1,
                                    file_name="a.xlsx", uploaded_at=dt.datetime(2024, 2, 1),
                                    uploaded_by=None)], SCHEMAS["workbooks"])
    got = {(r.row_no, r.i, r.merged)
           for r in assy.assy_layout_check(wb, _assy_rows(spark, rows)).collect()}
    assert got == {(9, 9, True), (12, 12, False)}


PAGE = ("<html><body><table class='grid'><tr><th>PostDate</th><th>Work\r\nCenter</th>"
        "<th>WorkOrderType</th><th>StdManHour</th><th>ActManHour</th><th>Detail</th></tr>"
        "<tr><td>20240105</td><td> SMT-TOP  </td><td>ZP01</td><td>1.50</td><td>2.00</td>"
        "<td><a href='#'>x</a></td></tr>"
        "<tr><TD>20240105</TD><td>A&amp;B</td><td>ZR01</td><td>\r\n 3 </td><td>0</td><td></td></tr>"
        "<tr><td>合計</td><td></td><td></td><td>4.50</td><td>2.00</td><td></td></tr>"
        "</table></body></html>")


def _pages(spark, rows):
    return spark.createDataFrame([Row(**{f.name: r.get(f.name) for f in SCHEMAS["labor_pages"].fields})
                                  for r in rows], SCHEMAS["labor_pages"])


def test_labor_day_page_parsing_and_latest_fetch(spark):
    day = dt.date(2024, 1, 5)
    common = dict(kind="day", plant="P", query_dept="SMT", query_date=day)
    pages = _pages(spark, [
        dict(page_id=1, status=200.0, fetched_at=dt.datetime(2024, 1, 6), html=PAGE, **common),
        dict(page_id=2, status=200.0, fetched_at=dt.datetime(2024, 1, 8),
             html=PAGE.replace("1.50", "9.00"), **common),
        dict(page_id=3, status=502.0, fetched_at=dt.datetime(2024, 1, 9), html="<h1>x</h1>", **common),
        dict(page_id=4, status=200.0, fetched_at=dt.datetime(2024, 1, 10), html="<p>no data</p>", **common),
    ])
    rows = labor_pages.labor_day_rows(pages).orderBy("work_center").collect()
    assert [(r.work_center, r.order_type, float(r.std_hours), float(r.act_hours), r.page_id)
            for r in rows] == [("A&B", "ZR01", 3.0, 0.0, 2), ("SMT-TOP", "ZP01", 9.0, 2.0, 2)]
    by_center = {r.work_center: r.achievement for r in labor.labor_by_center(
        labor_pages.labor_day_rows(pages)).collect()}
    assert by_center == {"A&B": None, "SMT-TOP": 4.5}
    skipped = {r.page_id: r.reason for r in labor_pages.skipped_pages(pages).collect()}
    assert skipped == {3: "http_error", 4: "no_table"}


def test_unparsable_day_hours_fail_naming_the_page(spark):
    pages = _pages(spark, [dict(page_id=77, kind="day", plant="P", query_dept="SMT",
                                query_date=dt.date(2024, 1, 5), status=200.0,
                                fetched_at=dt.datetime(2024, 1, 6),
                                html=PAGE.replace("1.50", "N/A"))])
    with pytest.raises(Exception, match="labor page 77"):
        labor_pages.labor_day_rows(pages).collect()


def test_order_pages_keep_bad_numbers_as_null(spark):
    html = ("<table><tr><th>PostDate</th><th>WorkOrder</th><th>ItemNo</th><th>OpSeq</th>"
            "<th>StdManHour</th><th>ActManHour</th><th>Memo</th></tr>"
            "<tr><td>20240105</td><td>100000000001</td><td>PN-1</td><td>10</td><td>N/A</td>"
            "<td>-</td><td>rework</td></tr>"
            "<tr><td>20240105</td><td>100000000001</td><td>PN-1</td><td>10</td><td>N/A</td>"
            "<td>-</td><td>rework</td></tr>"
            "<tr><td>合計</td><td></td><td></td><td></td><td>0</td><td>0</td><td></td></tr></table>")
    pages = _pages(spark, [dict(page_id=5, kind="order", plant="P", query_dept="SMT",
                                query_center="SMT     ", query_date=dt.date(2024, 1, 5),
                                status=200.0, fetched_at=dt.datetime(2024, 1, 6), html=html)])
    rows = labor_pages.labor_order_rows(pages).collect()
    assert len(rows) == 2  # repeated rows are kept
    assert all(r.std_hours is None and r.act_hours is None and r.work_center == "SMT"
               and r.op_seq == 10 for r in rows)


def test_current_upload_ties_and_counts(spark):
    t = dt.datetime(2024, 2, 1, 8)
    wb = spark.createDataFrame([
        Row(upload_id=1, plant="P", dept="SMT", year=2024, month=1, file_name="a.xlsx",
            uploaded_at=t, uploaded_by=None),
        Row(upload_id=2, plant="P", dept="SMT", year=2024, month=1, file_name="b.XLSX",
            uploaded_at=t, uploaded_by="E1"),
        Row(upload_id=3, plant="P", dept="SMT", year=2024, month=1, file_name="c",
            uploaded_at=t - dt.timedelta(days=1), uploaded_by="E1"),
    ], SCHEMAS["workbooks"])
    cur = uploads.current_uploads(wb).collect()
    assert [(r.upload_id, r.n_uploads) for r in cur] == [(2, 3)]
    fmt = {r.upload_id: (r.ext, r.format, r.accepted)
           for r in uploads.upload_format_check(wb).collect()}
    assert fmt == {1: ("xlsx", "xlsx", True), 2: ("xlsx", "xlsx", True), 3: ("", None, False)}


def test_summary_day_outside_month_is_reported_not_loaded(spark):
    wb = spark.createDataFrame([Row(upload_id=1, plant="P", dept="EOL", year=2023, month=2,
                                    file_name="a.xlsx", uploaded_at=dt.datetime(2023, 3, 1),
                                    uploaded_by=None)], SCHEMAS["workbooks"])
    fields = SCHEMAS["summary_rows"].fieldNames()
    rows = []
    for row_no, day in enumerate([28.0, 29.0, None]):
        values = {f: None for f in fields}
        values.update(upload_id=1, row_no=row_no, day=day, target_uph=float("nan"))
        rows.append(Row(**values))
    sr = spark.createDataFrame(rows, SCHEMAS["summary_rows"])
    daily = summary.daily_summary(wb, sr).collect()
    assert [(r.work_date, r.is_workday, r.target_uph) for r in daily] == [
        (dt.date(2023, 2, 28), True, None)]
    bad = summary.invalid_summary_days(wb, sr).collect()
    assert [(r.upload_id, r.row_no, r.day) for r in bad] == [(1, 1, 29.0)]


def test_missing_column_names_the_table(spark):
    df = spark.createDataFrame([(1,)], "upload_id bigint")
    with pytest.raises(MissingColumnsError, match="workbooks"):
        conform(df, "workbooks")


def test_station_performance_rules(spark):
    rows = [
        Row(run_id=1, plant="P", station="SMT", machine="L1", work_center="SMT",
            work_order="100000000001", product_no="X", product_name="n", run_date=dt.date(2024, 1, 1),
            start_time=None, end_time=None, target_qty=100.0, output_qty=None, aoi_output=50.0,
            spi_output=99.0, std_output=None),
        Row(run_id=2, plant="P", station="OPT", machine="O1", work_center=None,
            work_order="300000000001", product_no="X", product_name="n", run_date=dt.date(2024, 1, 1),
            start_time=None, end_time=None, target_qty=100.0, output_qty=40.0, aoi_output=None,
            spi_output=None, std_output=0.0),
        Row(run_id=3, plant="P", station="ICT", machine="I1", work_center=None,
            work_order="200000000001", product_no="X", product_name="n", run_date=dt.date(2024, 1, 1),
            start_time=None, end_time=None, target_qty=0.0, output_qty=40.0, aoi_output=None,
            spi_output=None, std_output=None),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["station_runs"])
    got = {r.run_id: (r.output, r.performance, r.order_class, r.below_target)
           for r in stations.station_performance(df).collect()}
    assert got == {1: (50, 0.5, "mass", True), 2: (40, 0.0, "trial", True),
                   3: (40, None, "other", None)}


def test_state_intervals_cross_midnight(spark):
    def ev(i, state, ts, dur):
        return Row(event_id=i, plant="P", station="SMT", machine="L1", state=state,
                   work_order=None, start_ts=ts, duration_min=dur, arrival_ts=ts)
    d = dt.datetime
    rows = [ev(1, "RUN", d(2024, 1, 1, 22), 60.0), ev(2, "run ", d(2024, 1, 1, 23), 90.0),
            ev(3, "RUN", d(2024, 1, 2, 1), 30.0), ev(4, "IDLE", d(2024, 1, 2, 2), None),
            ev(5, "RUN", d(2024, 1, 3, 5), 10.0), ev(5, "RUN", d(2024, 1, 3, 5), 10.0)]
    df = spark.createDataFrame(rows, SCHEMAS["machine_states"])
    got = [(r.start_ts, r.state, r.end_ts, r.n_events, r.minutes)
           for r in stations.machine_state_intervals(df).orderBy("start_ts").collect()]
    assert got == [
        (d(2024, 1, 1, 22), "RUN", d(2024, 1, 2, 1, 30), 3, 180.0),
        (d(2024, 1, 2, 2), "IDLE", None, 1, 0.0),
        (d(2024, 1, 3, 5), "RUN", d(2024, 1, 3, 5, 10), 1, 10.0),
    ]


def test_station_report_periods(spark, data_root):
    import os
    from taktline.plans import jobs
    folder = os.path.join(data_root, "sf0.1")
    day = jobs.station_report(spark, folder, "OPT", "day", "2024-06-05")
    assert set(day) == {"states", "runs"}
    assert day["runs"].filter(F.col("station") != "OPT").count() == 0
    assert day["runs"].filter(F.col("run_date") != dt.date(2024, 6, 4)).count() == 0
    week = jobs.station_report(spark, folder, "nonsense", "week", "2024-06-05")
    assert set(week) == {"states", "days"}
    assert {r.station for r in week["days"].collect()} <= {"SMT"}
    month = jobs.station_report(spark, folder, "ICT", "month", "2024-06-01")
    assert month["states"].count() == 0  # month to date is empty on the 1st


def test_nan_measures_read_as_null(spark):
    fields = SCHEMAS["station_runs"].fieldNames()
    row = {f: None for f in fields}
    row.update(run_id=1, target_qty=float("nan"), output_qty=3.0)
    df = spark.createDataFrame([Row(**row)], SCHEMAS["station_runs"])
    got = conform(df, "station_runs").first()
    assert got.target_qty is None and got.output_qty == 3.0


def test_labor_order_outliers_flag_far_postings(spark):
    from decimal import Decimal
    rows = []
    for i in range(30):
        std = Decimal("10.0") + Decimal(i % 5) / 10
        rows.append(Row(plant="P", dept="SMT", work_center="SMT", post_date=dt.date(2024, 1, 1 + i % 28),
                        work_order=f"1000000000{i:02d}", item_no="X", op_seq=10,
                        std_hours=std, act_hours=Decimal("10.0"), page_id=i))
    rows.append(Row(plant="P", dept="SMT", work_center="SMT", post_date=dt.date(2024, 1, 2),
                    work_order="100000000099", item_no="X", op_seq=10,
                    std_hours=Decimal("30.0"), act_hours=Decimal("10.0"), page_id=99))
    # A center with too few postings is never scored.
    rows.append(Row(plant="P", dept="EOL", work_center="EOL-ATE", post_date=dt.date(2024, 1, 2),
                    work_order="100000000100", item_no="X", op_seq=10,
                    std_hours=Decimal("90.0"), act_hours=Decimal("1.0"), page_id=100))
    schema = ("plant string, dept string, work_center string, post_date date, work_order string, "
              "item_no string, op_seq int, std_hours decimal(18,4), act_hours decimal(18,4), page_id bigint")
    got = labor.labor_order_outliers(spark.createDataFrame(rows, schema)).collect()
    assert [(r.page_id, round(r.achievement, 4)) for r in got] == [(99, 3.0)]
    assert got[0].z > 3
