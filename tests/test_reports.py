"""Reports without a plain-SQL statement: approximate aggregates, the
forecast, pareto ranking and the table writers."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from taktline.operators import production, summary
from taktline.operators.forecast import forecast_daily_output
from taktline.plans import jobs
from taktline.sources import sinks
from taktline.sources.tables import read_table


def _runs(spark, folder):
    t = lambda n: read_table(spark, folder, n)
    return production.all_runs(t("workbooks"), t("run_rows"), t("assy_rows"))


def test_approx_distinct_orders_within_stated_error(spark, sf001):
    runs = _runs(spark, sf001).filter(F.col("work_order") != "")
    exact = {(r.plant, r.dept, r.month): r.n for r in runs.groupBy(
        "plant", "dept", F.trunc("work_date", "month").alias("month")).agg(
        F.count_distinct("work_order").alias("n")).collect()}
    approx = {(r.plant, r.dept, r.month): r.n_orders
              for r in jobs.approx_distinct_work_orders(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.15 * n


def test_approx_uph_quantiles_rank_error(spark, sf001):
    got = jobs.approx_uph_quantiles(spark, sf001).toPandas()
    smt_eol = pd.concat([jobs.load_runs_smt(spark, sf001).toPandas(),
                         jobs.load_runs_eol(spark, sf001).toPandas()])
    smt_eol = smt_eol[smt_eol.actual_uph.notna()]
    smt_eol["month"] = pd.to_datetime(smt_eol.work_date).dt.to_period("M").dt.to_timestamp().dt.date
    groups = dict(list(smt_eol.groupby(["plant", "dept", "line", "month"])))
    assert len(groups) == len(got)
    for row in got.itertuples():
        values = sorted(groups[(row.plant, row.dept, row.line, row.month)].actual_uph)
        n = len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in values
            exact_rank = max(1, int(-(-q * n // 1)))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_reason_pareto_matches_counts(spark, sf001):
    reasons = jobs.downtime_reasons(spark, sf001).toPandas()
    reasons["month"] = pd.to_datetime(reasons.work_date).dt.to_period("M").dt.to_timestamp().dt.date
    counts = (reasons.drop_duplicates(["plant", "dept", "work_date", "category", "upload_id", "row_no"])
              .groupby(["plant", "dept", "month", "category"]).size().rename("n_runs").reset_index())
    counts = counts.sort_values(["plant", "dept", "month", "n_runs", "category"],
                                ascending=[True, True, True, False, True])
    counts["rank"] = counts.groupby(["plant", "dept", "month"]).cumcount() + 1
    want = {tuple(r) for r in counts[counts["rank"] <= 3][
        ["plant", "dept", "month", "category", "n_runs", "rank"]].itertuples(index=False)}
    got = {(r.plant, r.dept, r.month, r.category, r.n_runs, r.rank)
           for r in jobs.reason_pareto(spark, sf001).collect()}
    assert got == want


def test_problem_runs_are_the_flagged_runs(spark, sf001):
    runs = _runs(spark, sf001)
    want = {(r.dept, r.upload_id, r.work_date, r.row_id) for r in runs.filter("problem").collect()}
    got = {(r.dept, r.upload_id, r.work_date, r.row_id)
           for r in jobs.problem_runs(spark, sf001).collect()}
    assert got == want and got


def test_order_classes_partition_each_day(spark, sf001):
    per_day = jobs.runs_by_order_class(spark, sf001).groupBy("plant", "dept", "work_date").agg(
        F.sum("n_runs").alias("n"))
    direct = _runs(spark, sf001).groupBy("plant", "dept", "work_date").agg(F.count("*").alias("n"))
    assert per_day.exceptAll(direct).count() == 0 and direct.exceptAll(per_day).count() == 0


def test_forecast_beats_flat_mean_on_held_out_week(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    daily = summary.daily_summary(read_table(spark, folder, "workbooks"),
                                  read_table(spark, folder, "summary_rows"))
    last = daily.groupBy("plant", "dept").agg(F.max("work_date").alias("_last"))
    keyed = daily.join(last, ["plant", "dept"])
    train = keyed.filter(F.col("work_date") <= F.date_sub("_last", 7)).drop("_last")
    held = keyed.filter(F.col("work_date") > F.date_sub("_last", 7)).select(
        "plant", "dept", F.col("work_date").alias("forecast_date"),
        F.when(F.col("is_workday"), F.coalesce("actual_qty", F.lit(0.0))).otherwise(0.0).alias("actual"))
    fc = forecast_daily_output(train, horizon_days=7).join(held, ["plant", "dept", "forecast_date"])
    train_last = train.groupBy("plant", "dept").agg(F.max("work_date").alias("_end"))
    flat = (train.join(train_last, ["plant", "dept"])
            .filter(F.col("work_date") > F.date_sub("_end", 56))
            .groupBy("plant", "dept").agg(F.avg(F.when(F.col("is_workday"), F.coalesce(
                "actual_qty", F.lit(0.0))).otherwise(0.0)).alias("flat")))
    scored = fc.join(flat, ["plant", "dept"]).select(
        F.abs(F.col("forecast_qty") - F.col("actual")).alias("e_model"),
        F.abs(F.col("flat") - F.col("actual")).alias("e_flat")).agg(
        F.avg("e_model").alias("model"), F.avg("e_flat").alias("flat"), F.count("*").alias("n")).first()
    assert scored.n > 0
    assert scored.model < scored.flat


def test_partitioned_write_replaces_only_reloaded_months(spark, sf001, scratch):
    path = os.path.join(scratch, "daily")
    daily = jobs.load_daily_summary(spark, sf001)
    sinks.write_daily_table(daily, path)
    before = spark.read.parquet(path).count()
    one_month = daily.filter((F.year("work_date") == 2023) & (F.month("work_date") == 1))
    changed = one_month.withColumn("actual_qty", F.lit(-1.0))
    sinks.write_daily_table(changed, path)
    after = spark.read.parquet(path)
    assert after.count() == before
    assert after.filter("actual_qty = -1").count() == one_month.count()


def test_csv_export_round_trip(spark, sf001, scratch):
    path = os.path.join(scratch, "export")
    rows = jobs.export_report(spark, sf001)
    sinks.export_report(rows, path)
    back = spark.read.option("header", "true").schema(
        "plant string, work_date date, upload_id bigint, row_no int, block_id int, line string, "
        "work_order string, actual_qty double, dept string, month date, order_class string").csv(path)
    # CSV writes a null as an empty cell and '' as "", and reads both back
    # as null; compare text columns with that in mind.
    text = {"plant", "dept", "order_class", "line", "work_order"}
    norm = lambda df: df.select([F.coalesce(F.col(c), F.lit("")).alias(c) if c in text
                                 else F.col(c) for c in rows.columns])
    assert norm(back).exceptAll(norm(rows)).count() == 0
    assert norm(rows).exceptAll(norm(back)).count() == 0


def test_load_tables_writes_and_reloads_only_recent_months(spark, sf001, scratch):
    import datetime as dt

    from taktline.plans.load import load_tables
    from taktline.sources.loads import read_months
    out = os.path.join(scratch, "tables")
    load_tables(spark, sf001, out)
    daily = read_months(spark, f"{out}/daily_summary")
    assert daily.count() == jobs.load_daily_summary(spark, sf001).count()
    runs = read_months(spark, f"{out}/runs")
    assert runs.count() == jobs.export_report(spark, sf001).count()
    assert read_months(spark, f"{out}/labor_day").count() == \
        jobs.extract_labor_day_rows(spark, sf001).count()
    before = {tuple(r) for r in daily.collect()}
    # Reloading with a cut-off rewrites only the months uploaded after it,
    # and leaves the table's content the same.
    load_tables(spark, sf001, out, since=dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))
    after = {tuple(r) for r in read_months(spark, f"{out}/daily_summary").collect()}
    assert after == before


@pytest.mark.parametrize("merge", ["true", "false"])
def test_run_pages_follow_each_other(spark, sf001, merge):
    """Pages in front, at the end and beyond it, within and across stored ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
    try:
        every = jobs.runs_by_order_class(spark, sf001).agg({"n_runs": "sum"}).first()[0]
        size = every // 3 + 1
        pages = [jobs.sorted_run_page(spark, sf001, page, size).orderBy("position").collect() for page in range(4)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = [r for page in pages for r in page]
    assert [len(p) for p in pages] == [size, size, every - 2 * size, 0]
    assert [r.position for r in rows] == list(range(every))
    keys = [(-r.actual_qty, r.plant, r.dept, r.work_date, r.upload_id, r.row_id) for r in rows]
    assert keys == sorted(keys) and len(set(keys)) == every
