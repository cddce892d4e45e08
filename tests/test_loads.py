"""Loads replace months as a whole, keep earlier versions and survive interruptions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from taktline.operators import versions
from taktline.operators.stations import select_station
from taktline.plans import history, jobs
from taktline.plans.load import load_tables
from taktline.sources import loads
from taktline.sources.loads import read_months, replace_months
from taktline.sources.tables import Tables
from tests.frames import compare, spark_result


def content(spark, path):
    return sorted((r.dept, r.month, r.n) for r in read_months(spark, path).collect())


def test_months_are_replaced_as_a_whole(spark, scratch, monkeypatch):
    kind = "dept string, month int, n int"
    table = lambda *rows: spark.createDataFrame(list(rows), kind)
    by = ["dept", "month"]
    replace_months(table(("SMT", 1, 1), ("SMT", 1, 2), ("EOL", 1, 3)), scratch, by)
    replace_months(table(("SMT", 2, 4)), scratch, by, table(("SMT", 1, 0), ("SMT", 2, 0)))
    assert content(spark, scratch) == [("EOL", 1, 3), ("SMT", 2, 4)]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(loads, "_loads", stop)
        with pytest.raises(RuntimeError):
            replace_months(table(("EOL", 1, 9)), scratch, by, table(("EOL", 1, 0)))
    assert content(spark, scratch) == [("EOL", 1, 3), ("SMT", 2, 4)]
    replace_months(table(), scratch, by)
    assert content(spark, scratch) == []


def test_reload_empties_a_month_revised_to_no_runs(spark, sf001, scratch):
    base, out = os.path.join(scratch, "base"), os.path.join(scratch, "out")
    os.makedirs(base)
    for name in os.listdir(sf001):
        if name != "workbooks.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(base, name))
    workbooks = Tables(spark, sf001).workbooks
    workbooks.write.parquet(f"{base}/workbooks.parquet")
    load_tables(spark, base, out)
    month = "dept = 'SMT' AND year = 2023 AND month = 3"
    assert not read_months(spark, f"{out}/runs").filter(month).isEmpty()
    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    (workbooks.filter(month).withColumns({"upload_id": -1 - F.col("upload_id"), "uploaded_at": F.lit(late)})
     .write.mode("append").parquet(f"{base}/workbooks.parquet"))
    load_tables(spark, base, out, since=late - dt.timedelta(days=1))
    runs = read_months(spark, f"{out}/runs")
    assert runs.filter(month).isEmpty()
    assert runs.count() == jobs.export_report(spark, base).count() > 0


def test_versions_in_any_order_and_number_of_loads(spark, sf001, scratch):
    t = Tables(spark, sf001)
    bare = t.workbooks.limit(1).withColumns({"upload_id": F.lit(-5).cast("long"), "uploaded_at": F.lit("2031-01-01").cast("timestamp")})
    workbooks = spark.createDataFrame(t.workbooks.union(bare).collect(), t.workbooks.schema)
    once, parts = os.path.join(scratch, "once"), os.path.join(scratch, "parts")
    versions.take_in_uploads(spark, once, workbooks, t.run_rows, t.assy_rows)
    for part in (workbooks.filter("upload_id % 2 = 1"), workbooks.filter("upload_id < 0"), workbooks, workbooks):
        versions.take_in_uploads(spark, parts, part, t.run_rows, t.assy_rows)
    want = versions.month_versions(spark, once)
    assert want.count() == workbooks.count()
    assert compare(spark_result(versions.month_versions(spark, parts)), spark_result(want), want.columns) is None
    last = want.filter("upload_id = -5").first()
    assert (last.n_runs, last.actual_qty, last.valid_to) == (0, 0.0, None)
    # What is valid now is what the reports show.
    columns = ["plant", "dept", "work_date", "upload_id", "actual_qty"]
    present = jobs.export_report(spark, sf001).join(workbooks.filter("upload_id = -5").select("plant", "dept", F.make_date(
        "year", "month", F.lit(1)).alias("month")), ["plant", "dept", "month"], "left_anti")
    valid = versions.runs_valid_at(spark, parts, dt.datetime(2032, 1, 1, tzinfo=dt.timezone.utc))
    assert compare(spark_result(valid.select(columns)), spark_result(present.select(columns)), columns) is None
    assert versions.runs_valid_at(spark, parts, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)).isEmpty()


def test_export_writes_the_rows_it_returns(spark, sf001, scratch):
    rows = history.export_runs(spark, sf001, f"{scratch}/export")
    written = spark.read.option("header", True).csv(f"{scratch}/export")
    assert written.count() == rows.count() > 0
    assert set(written.columns) == set(rows.columns)
    assert any(name.startswith("dept=") for name in os.listdir(f"{scratch}/export"))


def test_unknown_station_means_the_departments_first(spark):
    rows = spark.createDataFrame([("SMT",), ("ICT",), ("ATE",), ("OPT",)], "station string")
    for station, dept, want in (("x", "SMT", "SMT"), ("x", "EOL", "ATE"), ("OPT", "EOL", "OPT")):
        assert [r.station for r in select_station(rows, station, dept).collect()] == [want]
