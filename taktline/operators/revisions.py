"""Differences between a month's previous and current workbook upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.dates import sheet_date
from taktline.sources.uploads import MONTH_KEY


def upload_revision_diff(workbooks: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """Summary days whose output or planned hours changed between the
    previous and the current upload of a month, or exist in only one.

    The two latest uploads per month are found with a bounded window
    (at most two rows per month survive each input partition); their rows
    are then compared in one aggregation keyed by month and day.
    """
    latest = Window.partitionBy(*MONTH_KEY).orderBy(
        F.col("uploaded_at").desc(), F.col("upload_id").desc())
    last_two = (workbooks.select("upload_id", *MONTH_KEY, "uploaded_at")
                .withColumn("_rank", F.row_number().over(latest))
                .filter("_rank <= 2"))
    months_with_two = last_two.filter("_rank = 2").select(*MONTH_KEY)
    pair = last_two.join(months_with_two, MONTH_KEY, "left_semi")
    rows = (summary_rows.filter(F.col("day").isNotNull())
            .join(pair.select("upload_id", *MONTH_KEY, "_rank"), "upload_id")
            .withColumn("work_date", sheet_date(F.col("year"), F.col("month"), F.col("day")))
            .filter(F.col("work_date").isNotNull()))
    cur = F.col("_rank") == 1
    prev = F.col("_rank") == 2
    compared = rows.groupBy("plant", "dept", "work_date").agg(
        F.count(F.when(prev, 1)).alias("_n_prev"),
        F.count(F.when(cur, 1)).alias("_n_cur"),
        F.max(F.when(prev, F.col("actual_qty"))).alias("prev_actual_qty"),
        F.max(F.when(cur, F.col("actual_qty"))).alias("cur_actual_qty"),
        F.max(F.when(prev, F.col("planned_hours"))).alias("prev_planned_hours"),
        F.max(F.when(cur, F.col("planned_hours"))).alias("cur_planned_hours"))
    changed = ((F.col("_n_prev") == 0) | (F.col("_n_cur") == 0)
               | ~F.col("prev_actual_qty").eqNullSafe(F.col("cur_actual_qty"))
               | ~F.col("prev_planned_hours").eqNullSafe(F.col("cur_planned_hours")))
    return compared.filter(changed).select(
        "plant", "dept", "work_date", "prev_actual_qty", "cur_actual_qty",
        "prev_planned_hours", "cur_planned_hours")
