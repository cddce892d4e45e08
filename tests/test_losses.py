"""Standstill around shift changes and the effect of losses, against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from taktline.operators import handovers, regression
from taktline.operators.summary import LOSS_COLUMNS
from taktline.plans import jobs
from taktline.sources.tables import SUMMARY_MEASURES, Tables

MINUTE = 60_000_000


def test_clock_texts(spark):
    clocks = {"8:00": 480, "08:00:30": 480.5, "24:00": 0, "1900-01-01 00:00:00": 0, " 23:59 ": 1439, "25:00": None,
              "8:60": None, "": None, None: None, "8": None, "morning": None}
    rows = spark.createDataFrame([(c,) for c in clocks], "clock string")
    got = {r[0]: r[1] for r in rows.select("clock", handovers.clock_micros(F.col("clock"))).collect()}
    assert got == {c: None if m is None else m * MINUTE for c, m in clocks.items()}


def standstill(runs: list, shifts: list) -> dict:
    """Loss per line and change, by comparing all runs, shifts and seconds of the window."""
    out = {}
    lines = defaultdict(set)
    for plant, dept, line, since, until in runs:
        lines[plant, dept, line].add((since, until))
    for (plant, dept, line), own in lines.items():
        there = [s for s in shifts if s[:2] == (plant, dept)]
        for change in {s[3] for s in there} & {s[2] for s in there}:
            ends, starts = ([s for s in there if s[i] == change] for i in (3, 2))
            if not all(any(a < s[3] and b > s[2] for a, b in own for s in side) for side in (ends, starts)):
                continue
            margin = max(s[4] or 0 for s in starts) * MINUTE
            edges = sorted({change - margin, change + margin, *(min(max(t, change - margin), change + margin) for r in own for t in r)})
            idle = sum(b - a for a, b in zip(edges, edges[1:]) if not any(s <= a and b <= u for s, u in own))
            out[plant, dept, line, change] = (2 * margin // MINUTE, round(idle / MINUTE, 6))
    return out


def test_handover_losses_equal_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    runs = [tuple(r) for r in handovers.timed_runs(t.workbooks, t.run_rows, t.assy_rows).filter("plant <= 'PL0001'").collect()]
    shifts = [tuple(r) for r in t.shift_calendar.filter("plant <= 'PL0001'").select(
        "plant", "dept", F.unix_micros("start_ts"), F.unix_micros("end_ts"), "handover_min").collect()]
    # A subset of days keeps the comparison of all pairs short.
    last = 1_675_900_000_000_000
    runs, shifts = [r for r in runs if r[3] < last], [s for s in shifts if s[2] < last]
    found = handovers.shift_handover_losses(
        spark.createDataFrame(runs, "plant string, dept string, line string, since long, until long"),
        handovers.shift_changes(spark.createDataFrame(shifts, "plant string, dept string, start long, end long, handover_min double")
                                .withColumns({"start_ts": F.timestamp_micros("start"), "end_ts": F.timestamp_micros("end")})))
    got = {(r.plant, r.dept, r.line, r.at): (r.window_min, round(r.loss_min, 6))
           for r in found.withColumn("at", F.unix_micros("change_ts")).collect()}
    want = standstill(runs, shifts)
    assert len(want) > 50
    assert got == want


def test_loss_effects_equal_least_squares(spark, sf001):
    days = jobs.load_daily_summary(spark, sf001).filter("is_workday").toPandas()
    losses = [c for _, c in LOSS_COLUMNS]
    days = days[days.planned_hours > 0].dropna(subset=["efficiency", *losses])
    got = {(r.plant, r.dept, r.category): r for r in jobs.loss_efficiency_effects(spark, sf001).collect()}
    assert len(got) == 6 * len(days.groupby(["plant", "dept"]))
    for (plant, dept), own in days.groupby(["plant", "dept"]):
        shares = own[losses].to_numpy(float) / 60 / own.planned_hours.to_numpy()[:, None]
        y = own.efficiency.to_numpy(float)
        slopes, _, rank, _ = np.linalg.lstsq(np.column_stack([np.ones(len(y)), shares]), y, rcond=None)
        rest = y - np.column_stack([np.ones(len(y)), shares]) @ slopes
        for i, (category, _) in enumerate(LOSS_COLUMNS):
            row = got[plant, dept, category]
            assert row.n_days == len(y) and np.isclose(row.mean_share, shares[:, i].mean())
            assert (row.coefficient is None) == (rank < 7)
            if rank == 7:
                assert np.isclose(row.coefficient, slopes[i + 1], rtol=1e-6)
                assert np.isclose(row.effect, slopes[i + 1] * shares[:, i].mean(), rtol=1e-6)
                assert np.isclose(row.r2, 1 - rest @ rest / ((y - y.mean()) ** 2).sum(), atol=1e-8)


def test_loss_effects_without_a_single_solution(spark):
    draw = np.random.default_rng(1)
    rows = []
    for dept, n in (("few", 6), ("zero", 30), ("twice", 30), ("flat", 30)):
        for day in range(n):
            losses = dict(zip([c for _, c in LOSS_COLUMNS], draw.uniform(1, 60, 6).tolist(), strict=True))
            losses |= {"idle_min": 0.0} if dept == "zero" else {"idle_min": 2 * losses["setup_min"]} if dept == "twice" else {}
            measures = dict.fromkeys(SUMMARY_MEASURES, 1.0) | losses | {"planned_hours": 10.0}
            measures["efficiency"] = 1.0 if dept == "flat" else draw.uniform()
            rows.append(("P", dept, dt.date(2023, 1, 1) + dt.timedelta(day), True, *measures.values()))
    daily = spark.createDataFrame(rows, ["plant", "dept", "work_date", "is_workday", *SUMMARY_MEASURES])
    found = regression.loss_efficiency_effects(daily).collect()
    assert len(found) == 24
    assert all(r.coefficient is None and r.effect is None and r.r2 is None for r in found if r.dept != "flat")
    assert all(abs(r.coefficient) < 1e-9 and r.r2 is None for r in found if r.dept == "flat")
    assert regression.loss_efficiency_effects(daily.limit(0)).isEmpty()
