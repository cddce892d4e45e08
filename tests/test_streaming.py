"""Stream jobs equal their batch counterparts, across restarts."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from taktline.operators import stations, summary
from taktline.sources.tables import read_table
from taktline.sources.sinks import write_partitioned
from taktline.sources.upsert import read_upserted, upsert_by_key
from taktline.streaming import jobs as stream_jobs
from tests.frames import compare, spark_result


def _write_part(folder: str, name: str, frame: pd.DataFrame, part: int, schema) -> None:
    fname = f"{name}.parquet" if part == 0 else f"{name}-{part}.parquet"
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False),
                   os.path.join(folder, fname))


def test_workbook_refresh_equals_batch_across_restarts(spark, sf001, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    wb = pq.read_table(f"{sf001}/workbooks.parquet")
    frame = wb.to_pandas().sort_values("uploaded_at")
    # Newest uploads arrive first for half the months: an older upload that
    # arrives later must change nothing.
    newest = frame.groupby(["plant", "dept", "year", "month"]).tail(1)
    rest = frame.drop(newest.index)
    chunks = [newest.iloc[: len(newest) // 2], rest, newest.iloc[len(newest) // 2:]]
    root = os.path.join(scratch, "state")
    summary_rows = read_table(spark, sf001, "summary_rows")
    for part, chunk in enumerate(chunks):
        _write_part(source, "workbooks", chunk, part, wb.schema)
        # Each call is a fresh start from the checkpoint.
        stream_jobs.run_workbook_refresh(
            spark, stream_jobs.table_stream(spark, source, "workbooks"), summary_rows, root)
    got = stream_jobs.refreshed_daily(spark, root)
    cols = ["plant", "dept", "work_date", "upload_id", "is_workday", "planned_hours",
            "actual_qty", "target_qty"]
    want = summary.daily_summary(read_table(spark, sf001, "workbooks"), summary_rows)
    assert compare(spark_result(got.select(cols)), spark_result(want.select(cols)), cols) is None
    # A second run with nothing new leaves the table as it is.
    stream_jobs.run_workbook_refresh(
        spark, stream_jobs.table_stream(spark, source, "workbooks"), summary_rows, root)
    again = stream_jobs.refreshed_daily(spark, root)
    assert again.count() == want.count()


def test_refresh_reads_only_its_uploads(spark, sf001, scratch, monkeypatch):
    """Uploads and their sheets arrive in two parts; the second refresh opens
    none of the folders that hold only earlier uploads."""
    monkeypatch.setattr(stream_jobs, "UPLOADS_PER_SPAN", 20)
    tables = {name: pq.read_table(f"{sf001}/{name}.parquet") for name in ("workbooks", "summary_rows")}
    cut = 20 * int(tables["workbooks"].to_pandas().upload_id.median() // 20)
    source, root = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    os.makedirs(source)
    for part in range(2):
        for name, table in tables.items():
            frame = table.to_pandas()
            _write_part(source, name, frame[(frame.upload_id >= cut) == bool(part)], part, table.schema)
        rows = stream_jobs.run_summary_clustering(spark, stream_jobs.table_stream(spark, source, "summary_rows"), root)
        uploads = stream_jobs.table_stream(spark, source, "workbooks")
        if part:
            near = stream_jobs.summary_rows_near(rows, spark.read.parquet(f"{source}/workbooks-1.parquet"))
            assert "PartitionFilters: [span" in near._jdf.queryExecution().executedPlan().toString()
            assert near.count() == len(frame[frame.upload_id >= cut])
        stream_jobs.run_workbook_refresh(spark, uploads, rows, root)
    cols = ["plant", "dept", "work_date", "upload_id", "planned_hours", "actual_qty"]
    want = summary.daily_summary(*(read_table(spark, sf001, name) for name in tables)).select(cols)
    got = stream_jobs.refreshed_daily(spark, root).select(cols)
    assert compare(spark_result(got), spark_result(want), cols) is None


def test_labor_ingest_equals_batch(spark, sf001, scratch):
    from taktline.sources import labor_pages
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    pages = pq.read_table(f"{sf001}/labor_pages.parquet")
    frame = pages.to_pandas().sort_values("fetched_at")
    half = len(frame) // 2
    root = os.path.join(scratch, "state")
    for part, chunk in enumerate([frame.iloc[:half], frame.iloc[half:]]):
        _write_part(source, "labor_pages", chunk, part, pages.schema)
        stream_jobs.run_labor_page_ingest(
            spark, stream_jobs.table_stream(spark, source, "labor_pages"), root)
    cols = ["plant", "dept", "post_date", "work_center", "order_type", "std_hours",
            "act_hours", "page_id"]
    got = read_upserted(spark, f"{root}/labor_day").select(cols)
    want = labor_pages.labor_day_rows(read_table(spark, sf001, "labor_pages"))
    assert compare(spark_result(got), spark_result(want.select(cols)), cols) is None
    ocols = ["plant", "dept", "work_center", "post_date", "work_order", "item_no", "op_seq",
             "std_hours", "act_hours", "page_id"]
    got_o = read_upserted(spark, f"{root}/labor_order").select(ocols)
    want_o = labor_pages.labor_order_rows(read_table(spark, sf001, "labor_pages"))
    assert compare(spark_result(got_o), spark_result(want_o.select(ocols)), ocols) is None
    skipped = spark.read.parquet(f"{root}/skipped_pages")
    assert skipped.count() == labor_pages.skipped_pages(
        read_table(spark, sf001, "labor_pages")).count()


def _event_chunks(sf001):
    events = pq.read_table(f"{sf001}/machine_states.parquet")
    frame = events.to_pandas().sort_values("arrival_ts")
    third = len(frame) // 3
    return events.schema, [frame.iloc[:third], frame.iloc[third:2 * third], frame.iloc[2 * third:]]


def test_state_distribution_stream_equals_batch_over_on_time_events(spark, sf001, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    schema, chunks = _event_chunks(sf001)
    root = os.path.join(scratch, "state")
    for part, chunk in enumerate(chunks):
        _write_part(source, "machine_states", chunk, part, schema)
        stream_jobs.run_state_distribution(
            spark, stream_jobs.table_stream(spark, source, "machine_states"), root)
    events = read_table(spark, sf001, "machine_states")
    on_time = events.filter(~stream_jobs.late_events(events))
    want = stations.state_distribution_daily(on_time)
    cols = ["plant", "station", "day", "state", "minutes", "n_events"]
    got = stream_jobs.state_distribution(spark, root).select(cols)
    assert compare(spark_result(got), spark_result(want.select(cols)), cols) is None
    late = events.filter(stream_jobs.late_events(events)).select("event_id").distinct().count()
    quarantined = spark.read.parquet(f"{root}/quarantine").select("event_id").distinct().count()
    assert late == quarantined > 0


@pytest.mark.parametrize("job, table", [
    ("stream_workbook_refresh", "workbooks"), ("stream_station_performance", "station_runs"),
    ("stream_state_distribution", "machine_states"), ("machine_state_ingest", "machine_states"),
    ("stream_labor_page_ingest", "labor_pages"), ("stream_machine_board", "machine_states")])
def test_empty_feeds_give_empty_tables(spark, sf001, scratch, job, table):
    for name in {table, "summary_rows"}:
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    result = getattr(stream_jobs, job)(spark, scratch)
    assert result.isEmpty() and "plant" in result.columns


def test_old_events_count_if_they_arrive_on_time(spark, scratch):
    """A stop that lasted three months ends, and is reported, after many newer events."""
    rows = [(1, "2023-05-01 08:00:00", 60.0, "2023-05-01 09:00:00"), (2, "2023-05-02 08:00:00", 60.0, "2023-05-02 09:00:00"),
            (3, "2023-02-01 00:00:00", 130_000.0, "2023-05-02 10:00:00"), (4, "2023-02-01 00:00:00", 5.0, "2023-05-02 10:00:00")]
    for part, (event, start, minutes, arrival) in enumerate([*rows, rows[2]]):
        frame = pd.DataFrame({"event_id": [event], "plant": "P", "station": "SMT", "machine": "M", "state": "pm ", "work_order": "",
                              "start_ts": pd.Timestamp(start, tz="UTC"), "duration_min": minutes,
                              "arrival_ts": pd.Timestamp(arrival, tz="UTC")})
        _write_part(scratch, "machine_states", frame, part, None)
        stream_jobs.run_state_distribution(spark, stream_jobs.table_stream(spark, scratch, "machine_states"), f"{scratch}/state")
    got = {(str(r.day), r.state): (r.minutes, r.n_events) for r in stream_jobs.state_distribution(spark, f"{scratch}/state").collect()}
    assert got == {("2023-05-01", "PM"): (60.0, 1), ("2023-05-02", "PM"): (60.0, 1), ("2023-02-01", "PM"): (130_000.0, 1)}
    assert [r.event_id for r in spark.read.parquet(f"{scratch}/state/quarantine").collect()] == [4]


def test_machine_state_ingest_keeps_each_event_once(spark, sf001, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    schema, chunks = _event_chunks(sf001)
    root = os.path.join(scratch, "state")
    for part, chunk in enumerate(reversed([*chunks, chunks[0]])):
        _write_part(source, "machine_states", chunk, part, schema)
        stream_jobs.run_machine_state_ingest(
            spark, stream_jobs.table_stream(spark, source, "machine_states"), root)
    landed = spark.read.parquet(f"{root}/events")
    want = stations.unique_events(read_table(spark, sf001, "machine_states"))
    assert landed.count() == want.count()
    assert landed.select(*want.columns).exceptAll(want).isEmpty()


@pytest.mark.parametrize("lateness", [None, "3650 days"])
def test_station_performance_stream_equals_batch(spark, sf001, scratch, lateness):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    runs = pq.read_table(f"{sf001}/station_runs.parquet")
    frame = runs.to_pandas().sort_values("run_id")
    half = len(frame) // 2
    root = os.path.join(scratch, "state")
    for part, chunk in enumerate([frame.iloc[:half], frame.iloc[half:]]):
        _write_part(source, "station_runs", chunk, part, runs.schema)
        stream_jobs.run_station_performance(
            spark, stream_jobs.table_stream(spark, source, "station_runs"), root, lateness)
    got = read_upserted(spark, f"{root}/running").select(
        "plant", "run_date", "machine", "work_order",
        F.coalesce("target_qty", F.lit(0)).alias("target_qty"),
        F.coalesce("output", F.lit(0)).alias("output"))
    want = stations.running_performance(read_table(spark, sf001, "station_runs"))
    cols = ["plant", "run_date", "machine", "work_order", "target_qty", "output"]
    assert compare(spark_result(got), spark_result(want.select(cols)), cols) is None


def test_newer_version_without_rows_empties_its_partition(spark, scratch):
    path = os.path.join(scratch, "table")
    row = "key string, version int, part string, value int"
    old = spark.createDataFrame([("a", 1, "p", 5)], row)
    newer = spark.createDataFrame([("a", 2, "p", None)], row)
    for keys, rows, left in ((old, old, 1), (newer, old.limit(0), 0), (old, old, 0)):
        upsert_by_key(spark, path, keys.drop("value"), rows, "key", "version", ["part"])
        assert read_upserted(spark, path).count() == left


def test_whole_write_leaves_no_stale_partition(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = spark.createDataFrame([("SMT", 1), ("EOL", 2)], "dept string, n int")
    write_partitioned(rows, path, ["dept"], whole=True)
    write_partitioned(rows.filter("n = 1"), path, ["dept"], whole=True)
    assert [r.dept for r in spark.read.parquet(path).collect()] == ["SMT"]


def test_machine_board_follows_late_events_across_restarts(spark, sf001, scratch):
    """The board after three starts equals one worked out from all events; the
    last part repeats events of the first and brings the latest day's first half."""
    source, root = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    os.makedirs(source)
    table = pq.read_table(f"{sf001}/machine_states.parquet")
    frame = table.to_pandas()
    frame = frame[frame.plant == frame.plant.min()]
    late = frame.event_id % 3 == 0
    half = frame.start_ts < frame.start_ts.median()
    for part, rows in enumerate([frame[~late & half], frame[~late & ~half], pd.concat([frame[late], frame[~late & half].head(50)])]):
        _write_part(source, "machine_states", rows, part, table.schema)
        stream_jobs.run_machine_board(spark, stream_jobs.table_stream(spark, source, "machine_states"), root)
    got = {r.machine: r for r in read_upserted(spark, f"{root}/board").collect()}
    events = frame.drop_duplicates("event_id").sort_values(["start_ts", "event_id"])
    events["state"] = events.state.str.strip().str.upper()
    assert set(got) == set(events.machine)
    for machine, own in events.groupby("machine"):
        last, row = own.iloc[-1], got[machine]
        others = own[own.state != last.state]
        run = own[own.start_ts.dt.date == last.start_ts.date()].query("state == 'RUN'").duration_min.sum()
        since = own.iloc[0 if others.empty else own.index.get_loc(others.index[-1]) + 1].start_ts
        assert (row.station, row.state) == (last.station, last.state)
        assert [pd.Timestamp(t).tz_localize(None) for t in (row.since_ts, row.last_start_ts)] == [
            t.tz_localize(None) for t in (since, last.start_ts)]
        assert row.work_order == own.work_order.dropna().iloc[-1]
        assert row.run_min == pytest.approx(run)


def test_folders_of_landed_events_do_not_grow_with_plants(spark, scratch):
    events = pd.DataFrame({"event_id": range(60), "plant": [f"P{i}" for i in range(60)], "station": "SMT", "machine": "M",
                           "state": "run ", "work_order": "", "start_ts": pd.Timestamp("2023-05-01 12:00", tz="UTC"),
                           "duration_min": 5.0, "arrival_ts": pd.Timestamp("2023-05-01 13:00", tz="UTC")})
    for part in range(2):
        _write_part(scratch, "machine_states", events[30 * part:30 * part + 40], part, None)
        stream_jobs.run_machine_state_ingest(spark, stream_jobs.table_stream(spark, scratch, "machine_states"), f"{scratch}/state")
    landed = spark.read.parquet(f"{scratch}/state/events")
    assert sorted(r.plant for r in landed.collect()) == sorted(events.plant)
    folders = {os.path.dirname(f) for f in landed.inputFiles()}
    assert 1 < len(folders) <= stream_jobs.PLANT_GROUPS


def test_folders_of_labor_rows_do_not_grow_with_plants(spark, sf001, scratch):
    pages = pq.read_table(f"{sf001}/labor_pages.parquet")
    frame = pages.to_pandas()
    usable = frame[(frame.kind == "day") & (frame.status == 200) & frame.html.str.contains("<td", na=False)]
    frame = pd.concat([usable.head(1)] * 30).assign(plant=[f"P{i}" for i in range(30)], page_id=range(30))
    _write_part(scratch, "labor_pages", frame, 0, pages.schema)
    stream_jobs.run_labor_page_ingest(spark, stream_jobs.table_stream(spark, scratch, "labor_pages"), f"{scratch}/state")
    landed = read_upserted(spark, f"{scratch}/state/labor_day")
    assert {r.plant for r in landed.select("plant").collect()} == set(frame.plant)
    folders = {os.path.dirname(f) for f in landed.inputFiles()}
    assert 1 < len(folders) <= stream_jobs.PLANT_GROUPS
