"""Batch load: raw tables of a data folder -> the derived tables.

``load_tables`` writes every derived table under ``out``. Tables keyed by
month change load by load (see ``sources.loads``; read them with
``read_months``); with ``since``, only months whose current workbook upload (or
labor page fetch) arrived after that instant are recomputed. They are replaced
as a whole, also when nothing is left of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.operators import assy, runs, summary
from taktline.sources import labor_pages, sinks, uploads
from taktline.sources.loads import replace_months
from taktline.sources.tables import Tables


def _recent_months(workbooks: DataFrame, since: dt.datetime) -> DataFrame:
    """Department-months (all plants together) with a newer current upload."""
    return (uploads.current_uploads(workbooks).filter(F.col("uploaded_at") > F.lit(since))
            .select("dept", "year", "month").distinct())


def load_tables(spark: SparkSession, base: str, out: str,
                since: dt.datetime | None = None) -> None:
    """Write the derived tables of ``base`` under ``out``."""
    t = Tables(spark, base)
    by_month, by_first_day = ["dept", "year", "month"], ["dept", "month"]
    wb, months, first_days = t.workbooks, None, None
    if since is not None:
        months = _recent_months(wb, since)
        first_days = months.select("dept", F.make_date("year", "month", F.lit(1)).alias("month"))
        wb = wb.join(months, by_month, "left_semi")

    replace_months(uploads.current_uploads(wb), f"{out}/current_uploads", by_month, months)
    sinks.write_partitioned(uploads.rejected_uploads(t.workbooks), f"{out}/rejected_uploads",
                            ["format"], whole=True)

    replace_months(sinks.with_year_month(summary.daily_summary(wb, t.summary_rows), "work_date"),
                   f"{out}/daily_summary", by_month, months)
    sinks.write_partitioned(summary.invalid_summary_days(t.workbooks, t.summary_rows),
                            f"{out}/invalid_summary_days", ["dept"], whole=True)

    cleaned = runs.smt_eol_runs(wb, t.run_rows).unionByName(
        assy.load_runs_assy(wb, t.assy_rows), allowMissingColumns=True)
    replace_months(sinks.with_year_month(cleaned, "work_date"), f"{out}/runs", by_month, months)
    reasons = runs.downtime_reasons(wb, t.run_rows).withColumn("month", F.trunc("work_date", "month"))
    replace_months(reasons, f"{out}/downtime_reasons", by_first_day, first_days)

    pages, fresh = t.labor_pages, None
    if since is not None:
        fresh = pages.filter(F.col("fetched_at") > F.lit(since)).select(
            F.col("query_dept").alias("dept"), F.trunc("query_date", "month").alias("month")).distinct()
    for name, rows in (("labor_day", labor_pages.labor_day_rows(pages)), ("labor_order", labor_pages.labor_order_rows(pages))):
        rows = rows.withColumn("month", F.trunc("post_date", "month"))
        if fresh is not None:
            rows = rows.join(fresh, by_first_day, "left_semi")
        replace_months(rows, f"{out}/{name}", by_first_day, fresh)
    sinks.write_partitioned(labor_pages.skipped_pages(pages), f"{out}/skipped_pages", ["kind"],
                            whole=True)
