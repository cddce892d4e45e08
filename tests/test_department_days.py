"""Reports per department and day against the single reports they join."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from taktline.operators import department_days
from taktline.operators.department_days import LOSSES, REASON_LOSS, STATED_LOSSES
from taktline.plans import jobs


def by_day(rows, date="work_date"):
    return {(r["plant"], r["dept"], r[date]): r for r in rows}


def test_day_report_agrees_with_its_sources(spark, sf001):
    got = jobs.department_day_report(spark, sf001).collect()
    report = by_day(got)
    assert len(report) == len(got)
    days = by_day(r for r in jobs.load_daily_summary(spark, sf001).collect() if r.is_workday)
    kpis = by_day(jobs.weekly_kpis(spark, sf001).collect())
    runs, problems, made = Counter(), Counter(), Counter()
    for job in (jobs.load_runs_smt, jobs.load_runs_eol, jobs.load_runs_assy):
        for r in job(spark, sf001).select("plant", "dept", "work_date", "actual_qty", "problem").collect():
            day = r[:3]
            runs[day] += 1
            problems[day] += r.problem
            made[day] += r.actual_qty
    hours = defaultdict(lambda: [0, 0])
    for r in jobs.labor_by_center(spark, sf001).collect():
        for i, value in enumerate((r.std_hours, r.act_hours)):
            hours[r.plant, r.dept, r.post_date][i] += value or 0
    losses = defaultdict(dict)
    for r in jobs.daily_time_budget(spark, sf001).collect():
        losses[r.plant, r.dept, r.work_date][r.category] = r.hours
    assert set(report) == set(days) | set(runs) | set(hours)
    for day, r in report.items():
        assert (r.n_runs, r.n_problem_runs) == (runs[day], problems[day])
        assert r.runs_qty == pytest.approx(made[day])
        assert (r.target_qty, r.actual_qty) == ((days[day].target_qty, days[day].actual_qty) if day in days else (None, None))
        names = ("efficiency", "utilization", "below_target")
        assert [r[n] for n in names] == [kpis[day][n] if day in kpis else None for n in names]
        most = max((losses[day].get(c, 0) for c in LOSSES))
        assert r.top_loss == (next(c for c in LOSSES if losses[day][c] == most) if most > 0 else None)
        std, act = hours.get(day, (0, 0))
        assert r.achievement == (pytest.approx(float(std) / float(act)) if act else None)


def test_times_in_texts(spark):
    # Made-up reason texts.
    minutes = {"換線1.5H": 90, "換線 30 分, 首件 10min": 40, "２小時": 120, "１．５ｈ": 90, "3 Hold": None, "5HR": None,
               "20MINS": 20, "1H30分": 90, "H": None, "": None, None: None, "設備2台": None, "0.5　小時。": 30}
    rows = spark.createDataFrame([(t,) for t in minutes], "text string")
    got = {r[0]: r[1] for r in rows.select("text", department_days.stated_minutes(F.col("text"))).collect()}
    assert got == minutes


def test_explained_losses_agree_with_reasons_and_notes(spark, sf001):
    got = jobs.explained_losses(spark, sf001).collect()
    lost = {(r.plant, r.dept, r.work_date, r.category): 60 * r.hours
            for r in jobs.daily_time_budget(spark, sf001).collect() if r.category != "run"}
    stated, untimed = Counter(), Counter()
    reasons = jobs.downtime_reasons(spark, sf001)
    for r in reasons.withColumn("minutes", department_days.stated_minutes(F.col("reason"))).collect():
        key = (r.plant, r.dept, r.work_date, REASON_LOSS[r.category])
        stated[key] += r.minutes or 0
        untimed[key] += r.minutes is None
    for r in jobs.load_runs_assy(spark, sf001).collect():
        for notes, category in ((r.setup_notes, "setup"), (r.repair_notes, "down")):
            for note in filter(None, notes.split(", ")):
                stated[r.plant, "ASSY", r.work_date, category] += float(note.rsplit(" : ")[-1])
    assert {(r.plant, r.dept, r.work_date, r.category) for r in got} == set(lost) and len(got) == len(lost)
    assert sum(stated.values()) > 0
    for r in got:
        key = (r.plant, r.dept, r.work_date, r.category)
        assert r.summary_min == pytest.approx(lost[key])
        if r.category not in STATED_LOSSES[r.dept]:
            assert r.stated_min is None and r.n_untimed is None
            continue
        assert r.stated_min == pytest.approx(stated[key])
        if r.dept != "ASSY":
            assert r.n_untimed == untimed[key]
