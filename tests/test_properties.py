"""Properties that must hold whatever the data: budgets add up, thresholds
nest, and results do not depend on how the input is split or ordered."""

from __future__ import annotations

from pyspark.sql import functions as F

from taktline.operators import assy, labor, summary
from taktline.plans import jobs
from taktline.sources import labor_pages
from taktline.sources.tables import read_table


def test_budget_categories_add_up_to_planned_hours(spark, sf001):
    daily = jobs.load_daily_summary(spark, sf001)
    complete = daily.filter(F.col("is_workday") & F.col("planned_hours").isNotNull())
    for col in ("setup_min", "down_min", "process_hold_min", "material_hold_min",
                "loaned_min", "idle_min"):
        complete = complete.filter(F.col(col).isNotNull())
    budget = summary.daily_time_budget(complete).groupBy("plant", "dept", "work_date").agg(
        F.sum("hours").alias("total"))
    check = budget.join(complete, ["plant", "dept", "work_date"]).select(
        F.max(F.abs(F.col("total") - F.col("planned_hours"))).alias("gap"), F.count("*").alias("n"))
    row = check.first()
    assert row.n > 0 and row.gap < 1e-9


def test_exceptions_grow_with_the_threshold(spark, sf001):
    pages = read_table(spark, sf001, "labor_pages")
    day, order = labor_pages.labor_day_rows(pages), labor_pages.labor_order_rows(pages)
    counts = []
    keys = None
    for t in ("0.50", "0.80", "0.90", "1.00"):
        got = labor.order_exceptions(day, order, "2023-01-01", "2024-12-31", t)
        rows = {(r.page_id, r.work_order, r.achievement) for r in got.collect()}
        if keys is not None:
            assert keys <= rows
        keys = rows
        counts.append(len(rows))
    assert counts == sorted(counts) and counts[-1] > counts[0]


def test_assy_runs_do_not_depend_on_input_order(spark, sf001):
    wb = read_table(spark, sf001, "workbooks")
    rows = read_table(spark, sf001, "assy_rows")
    shuffled = rows.orderBy(F.rand(7)).repartition(5)
    a = assy.load_runs_assy(wb, rows)
    b = assy.load_runs_assy(wb, shuffled)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


def test_labor_rows_do_not_depend_on_input_split(spark, sf001):
    pages = read_table(spark, sf001, "labor_pages")
    a = labor_pages.labor_day_rows(pages)
    b = labor_pages.labor_day_rows(pages.repartition(7, "page_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
