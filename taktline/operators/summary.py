"""By-date summary sheets: the daily table and everything built on it.

The daily table has one row per plant, department and calendar day of the
current upload of each month. Reports over it (time budgets, week ranges,
weekly KPIs, monthly roll-ups) aggregate on keys that start with
(plant, dept), so their shuffles stay small: a department has at most one
row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.dates import as_date, month_start, sheet_date, week_monday
from taktline.functions.text import adaptive_round
from taktline.sources.tables import SUMMARY_MEASURES
from taktline.sources.uploads import current_upload_ids

# Loss categories of the time budget and the sheet columns (minutes) they
# come from; "run" is what remains of the planned hours.
LOSS_COLUMNS = (
    ("setup", "setup_min"),
    ("down", "down_min"),
    ("process_hold", "process_hold_min"),
    ("material_hold", "material_hold_min"),
    ("loaned", "loaned_min"),
    ("idle", "idle_min"),
)
CATEGORIES = tuple(c for c, _ in LOSS_COLUMNS) + ("run",)


def _current_summary(workbooks: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """Summary rows of current uploads with plant, dept and the sheet's date
    parts. ``work_date`` is null for a day that does not exist in its month."""
    return summary_rows_of(current_upload_ids(workbooks), summary_rows)


def summary_rows_of(current: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """Summary rows with a day of the uploads in ``current`` (upload_id,
    plant, dept, year, month), dated."""
    rows = summary_rows.filter(F.col("day").isNotNull())
    return (rows.join(current, "upload_id")
            .withColumn("work_date", sheet_date(F.col("year"), F.col("month"), F.col("day"))))


def daily_summary(workbooks: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """The typed daily table: one row per non-null day of each current
    upload's summary sheet, with ``work_date`` and ``is_workday`` (target
    UPH present; 0 counts). Measures are copied unchanged, NaN as null.
    Days that do not exist in their month are left to
    :func:`invalid_summary_days`.
    """
    return daily_rows_of(_current_summary(workbooks, summary_rows))


def daily_rows_of(dated: DataFrame) -> DataFrame:
    """Daily-table rows from dated summary rows (see :func:`summary_rows_of`)."""
    rows = dated.filter(F.col("work_date").isNotNull())
    measures = [F.nanvl(F.col(m), F.lit(None).cast("double")).alias(m) for m in SUMMARY_MEASURES]
    return rows.select(
        "plant", "dept", "work_date", "upload_id", "row_no",
        F.col("target_uph").isNotNull().alias("is_workday"), *measures)


def invalid_summary_days(workbooks: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """Summary rows of current uploads whose day does not exist in the
    workbook's month, named by upload and row."""
    return (_current_summary(workbooks, summary_rows)
            .filter(F.col("work_date").isNull())
            .select("upload_id", "row_no", "plant", "dept", "year", "month", "day"))


def workdays(daily: DataFrame) -> DataFrame:
    return daily.filter(F.col("is_workday"))


def with_time_budget(daily: DataFrame) -> DataFrame:
    """Adds the six loss categories in hours and the residual ``run``.

    ``run`` is planned hours minus the six losses; it is null when any of
    them or the planned hours is null, and it may be negative. The sheet's
    own run hours and line-off minutes are not used.
    """
    losses = {cat: F.col(src) / 60.0 for cat, src in LOSS_COLUMNS}
    run = F.col("planned_hours")
    for expr in losses.values():
        run = run - expr
    return daily.withColumns({**losses, "run": run})


def _unpivot_categories(df: DataFrame, ids: list[str]) -> DataFrame:
    return df.unpivot(ids, list(CATEGORIES), "category", "hours")


def daily_time_budget(daily: DataFrame) -> DataFrame:
    """Seven rows per workday: hours per loss category and run (null as 0)."""
    budget = with_time_budget(workdays(daily)).select(
        "plant", "dept", "work_date",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in CATEGORIES])
    return _unpivot_categories(budget, ["plant", "dept", "work_date"])


def _sum_or_zero(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0.0)).alias(col)


def monthly_time_budget(daily: DataFrame) -> DataFrame:
    """Category hours per plant, dept and month over workdays, with each
    category's share of the month's seven-category total (null when 0).

    The total is computed in the same aggregate before unpivoting, so the
    share needs no second pass over the month.
    """
    sums = (with_time_budget(workdays(daily))
            .groupBy("plant", "dept", month_start(F.col("work_date")).alias("month"))
            .agg(*[_sum_or_zero(c) for c in CATEGORIES]))
    total = sum((F.col(c) for c in CATEGORIES[1:]), F.col(CATEGORIES[0]))
    long = _unpivot_categories(sums.withColumn("_total", total),
                               ["plant", "dept", "month", "_total"])
    return long.select(
        "plant", "dept", "month", "category", "hours",
        F.when(F.col("_total") != 0, F.col("hours") / F.col("_total")).alias("share"))


def _with_week_range(daily: DataFrame) -> DataFrame:
    """Tags each daily row with its Monday-based week inside its calendar
    month and that week's first and last workday."""
    keyed = daily.withColumns({"month": month_start(F.col("work_date")),
                               "week": week_monday(F.col("work_date"))})
    group = Window.partitionBy("plant", "dept", "month", "week")
    workday = F.when(F.col("is_workday"), F.col("work_date"))
    return keyed.withColumns({"week_start": F.min(workday).over(group),
                              "week_end": F.max(workday).over(group)})


def week_ranges(daily: DataFrame) -> DataFrame:
    """Working weeks per department-month: first and last observed workday
    of each Monday-based week, cut at month ends, with a display label."""
    return (workdays(daily)
            .groupBy("plant", "dept", month_start(F.col("work_date")).alias("month"),
                     week_monday(F.col("work_date")).alias("week"))
            .agg(F.min("work_date").alias("week_start"), F.max("work_date").alias("week_end"),
                 F.count(F.lit(1)).cast("int").alias("n_workdays"))
            .select("plant", "dept", "month", "week_start", "week_end",
                    week_label("week_start", "week_end").alias("label"), "n_workdays"))


def week_label(start: str, end: str) -> Column:
    return F.concat(F.date_format(start, "yyyy-MM-dd"), F.lit(" ~ "),
                    F.date_format(end, "yyyy-MM-dd"))


def weekly_time_budget(daily: DataFrame) -> DataFrame:
    """Category hours per working week range, summing every daily row whose
    date lies inside the range, workday or not.

    One window (partitioned by the week) finds the range and the aggregate
    reuses that partitioning, so the whole job shuffles once.
    """
    ranged = _with_week_range(with_time_budget(daily)).filter(
        F.col("work_date").between(F.col("week_start"), F.col("week_end")))
    sums = (ranged.groupBy("plant", "dept", "month", "week", "week_start", "week_end")
            .agg(*[_sum_or_zero(c) for c in CATEGORIES]))
    return _unpivot_categories(
        sums.drop("month", "week"), ["plant", "dept", "week_start", "week_end"])


def latest_workday(daily: DataFrame) -> DataFrame:
    """Default report day per department-month: the workday with the
    largest summary row number."""
    return (workdays(daily)
            .groupBy("plant", "dept", month_start(F.col("work_date")).alias("month"))
            .agg(F.max_by("work_date", "row_no").alias("work_date")))


def latest_week(daily: DataFrame) -> DataFrame:
    """Default report week per department-month: the latest week range."""
    last = (week_ranges(daily).groupBy("plant", "dept", "month")
            .agg(F.max(F.struct("week_start", "week_end")).alias("w")))
    return last.select("plant", "dept", "month", "w.week_start", "w.week_end",
                       week_label("w.week_start", "w.week_end").alias("label"))


def _ratio_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def weekly_kpis(daily: DataFrame) -> DataFrame:
    """Weekly KPI rows (see :func:`weekly_kpi_days`) without the week end."""
    return weekly_kpi_days(daily).drop("week_end")


def weekly_kpi_days(daily: DataFrame) -> DataFrame:
    """Per working day inside a week range: output, efficiency, utilization
    and quality figures, and whether rounded efficiency is under target.

    Efficiency is the sheet's value, except EOL where it is actual / target
    output. Utilization is run / planned hours, except ASSY where it is
    (planned - losses) / planned. Divisions by 0 and nulls show as 0.
    """
    losses = sum((F.col(src) for _, src in LOSS_COLUMNS[1:]), F.col(LOSS_COLUMNS[0][1]))
    eff = F.when(F.col("dept") == "EOL", _ratio_or_zero(F.col("actual_qty"), F.col("target_qty"))) \
        .otherwise(F.coalesce(F.col("efficiency"), F.lit(0.0)))
    util = F.when(F.col("dept") == "ASSY", _ratio_or_zero(
        F.col("planned_hours") - losses / 60.0, F.col("planned_hours"))) \
        .otherwise(_ratio_or_zero(F.col("run_hours"), F.col("planned_hours")))
    days = _with_week_range(daily).filter(
        F.col("target_uph").isNotNull() & F.col("planned_hours").isNotNull())
    zero = F.lit(0.0)
    return days.select(
        "plant", "dept", "work_date", "week_start", "week_end",
        F.coalesce("target_qty", zero).alias("target_qty"),
        F.coalesce("actual_qty", zero).alias("actual_qty"),
        eff.alias("efficiency"), util.alias("utilization"),
        F.coalesce("scrap_qty", zero).alias("scrap_qty"),
        F.coalesce("defect_rate", zero).alias("defect_rate"),
        F.coalesce("first_pass_yield", zero).alias("first_pass_yield"),
    ).withColumn("below_target", adaptive_round(F.col("efficiency")) < 1)


def kpi_day_slice(daily: DataFrame, start, end) -> DataFrame:
    """Daily rows with start <= work_date <= end, workdays or not."""
    return (daily.filter(F.col("work_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
            .select("plant", "dept", "work_date", "is_workday", "planned_hours", "actual_qty"))


def plant_month_kpis(daily: DataFrame) -> DataFrame:
    """Workday roll-up per plant, department and month."""
    sums = (workdays(daily)
            .groupBy("plant", "dept", month_start(F.col("work_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_workdays"),
                 *[_sum_or_zero(c) for c in ("target_qty", "actual_qty", "planned_hours", "run_hours")]))
    return sums.withColumns({
        "efficiency": F.when(F.col("target_qty") != 0, F.col("actual_qty") / F.col("target_qty")),
        "utilization": F.when(F.col("planned_hours") != 0, F.col("run_hours") / F.col("planned_hours")),
    })


def year_over_year_efficiency(daily: DataFrame) -> DataFrame:
    """Monthly efficiency beside the same month one year earlier."""
    monthly = plant_month_kpis(daily).select(
        "plant", "dept", "month", "efficiency",
        (F.year("month") * 12 + F.month("month")).alias("_m"))
    year_before = Window.partitionBy("plant", "dept").orderBy("_m").rangeBetween(-12, -12)
    prior = F.max("efficiency").over(year_before)
    return (monthly.withColumn("prior", prior)
            .select("plant", "dept", "month", "efficiency", "prior",
                    (F.col("efficiency") - F.col("prior")).alias("change")))


def efficiency_outlier_days(daily: DataFrame, trailing_days: int = 28,
                            min_days: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Workdays whose efficiency is more than ``z_limit`` sample standard
    deviations from the mean of the department's workdays in the previous
    ``trailing_days`` calendar days (at least ``min_days`` of them).

    The window is partitioned by (plant, dept); a department holds at most
    one row per calendar day, so a partition stays small.
    """
    days = workdays(daily).filter(F.col("efficiency").isNotNull()) \
        .withColumn("_d", F.unix_date("work_date"))
    trailing = Window.partitionBy("plant", "dept").orderBy("_d").rangeBetween(-trailing_days, -1)
    stats = days.select(
        "plant", "dept", "work_date", "efficiency",
        F.count("efficiency").over(trailing).alias("_n"),
        F.avg("efficiency").over(trailing).alias("mean"),
        F.stddev_samp("efficiency").over(trailing).alias("sd"))
    return (stats.filter((F.col("_n") >= min_days) & (F.col("sd") > 0))
            .withColumn("z", (F.col("efficiency") - F.col("mean")) / F.col("sd"))
            .filter(F.abs("z") > z_limit)
            .select("plant", "dept", "work_date", "efficiency", "mean", "sd", "z"))
