"""Labor reports over the typed labor tables.

Achievement is standard over actual man-hours. Hours are decimals so sums
are exact and independent of order; the ratio is taken last, as doubles,
and is null when the actual sum is 0 or null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.dates import as_date, day_spine, month_start
from taktline.sources.labor_pages import HOURS

CENTER_KEY = ["plant", "dept", "work_center"]


def achievement(std: Column, act: Column) -> Column:
    return F.try_divide(std.cast("double"), F.when(act != 0, act.cast("double")))


def _in_range(col: str, start, end) -> Column:
    return F.col(col).between(F.lit(as_date(start)), F.lit(as_date(end)))


def labor_by_center(day_rows: DataFrame) -> DataFrame:
    """Standard and actual man-hours per plant, dept, date and named work
    center (over all order types and pages) with their achievement."""
    return _center_days(day_rows.filter(F.col("work_center") != ""))


def _center_days(day_rows: DataFrame) -> DataFrame:
    sums = (day_rows.groupBy("plant", "dept", "post_date", "work_center")
            .agg(F.sum("std_hours").alias("std_hours"), F.sum("act_hours").alias("act_hours")))
    return sums.select(
        "plant", "dept", "post_date", "work_center",
        F.col("std_hours").cast(HOURS).alias("std_hours"),
        F.col("act_hours").cast(HOURS).alias("act_hours"),
        achievement(F.col("std_hours"), F.col("act_hours")).alias("achievement"))


def distinct_centers(day_rows: DataFrame) -> DataFrame:
    """Work centers that reported labor, with their active date span."""
    return (day_rows.filter(F.col("work_center") != "")
            .groupBy(*CENTER_KEY)
            .agg(F.min("post_date").alias("first_date"), F.max("post_date").alias("last_date"),
                 F.count_distinct("post_date").alias("n_days")))


def centers_in_range(day_rows: DataFrame, start, end) -> DataFrame:
    return (day_rows.filter(_in_range("post_date", start, end) & (F.col("work_center") != ""))
            .select(*CENTER_KEY).distinct())


def center_day_grid(day_rows: DataFrame, start, end) -> DataFrame:
    """Every center active in the range by every calendar day of the range.

    Days are generated per center with ``explode(sequence)``, not by joining
    against a table of days.
    """
    return (centers_in_range(day_rows, start, end)
            .select(*CENTER_KEY, F.explode(day_spine(start, end)).alias("day")))


def center_daily_achievement(day_rows: DataFrame) -> DataFrame:
    """Achievement per plant, dept, work center (blank ones too) and post date."""
    return _center_days(day_rows).select(*CENTER_KEY, "post_date", "achievement")


def labor_range_trend(day_rows: DataFrame, start, end) -> DataFrame:
    """Daily achievement per center for dates in [start, end] with postings."""
    return center_daily_achievement(day_rows.filter(_in_range("post_date", start, end)))


def achievement_envelope(day_rows: DataFrame, start, end) -> DataFrame:
    """Chart envelope per center: first/last date, target 1 and padded
    low/high bounds around the non-null daily achievements."""
    trend = labor_range_trend(day_rows, start, end).filter(F.col("achievement").isNotNull())
    return (trend.groupBy(*CENTER_KEY)
            .agg(F.min("post_date").alias("first_date"), F.max("post_date").alias("last_date"),
                 F.min("achievement").alias("_lo"), F.max("achievement").alias("_hi"))
            .select(*CENTER_KEY, "first_date", "last_date", F.lit(1.0).alias("target"),
                    (F.least(F.col("_lo"), F.lit(0.5)) - 0.1).alias("low"),
                    (F.greatest(F.col("_hi"), F.lit(1.5)) + 0.1).alias("high")))


def order_exceptions(day_rows: DataFrame, order_rows: DataFrame, start, end,
                     threshold=Decimal("0.95"), severe_gap=Decimal("0.05")) -> DataFrame:
    """Work-order postings in [start, end] below ``threshold`` achievement.

    Only centers with day-level postings in the range count (a semi-join on
    the distinct centers, which adaptive execution broadcasts when small).
    ``severe`` is below threshold - gap. Both comparisons multiply instead of
    dividing, so a posting exactly at a bound is not below it.
    """
    t = Decimal(str(threshold))

    def below(bound: Decimal):
        margin = F.lit(bound) * F.col("act_hours") - F.col("std_hours")
        return F.when(F.col("act_hours") > 0, margin > 0).otherwise(margin < 0)

    ratio = F.col("std_hours").cast("double") / F.col("act_hours").cast("double")
    orders = (order_rows.filter(_in_range("post_date", start, end))
              .filter(F.col("std_hours").isNotNull() & F.col("act_hours").isNotNull()
                      & (F.col("act_hours") != 0))
              .withColumn("achievement", ratio)
              .filter(below(t)))
    kept = orders.join(centers_in_range(day_rows, start, end), CENTER_KEY, "left_semi")
    return kept.select(
        *CENTER_KEY, "post_date",
        F.date_format("post_date", "yyyy/MM/dd").alias("post_date_text"),
        "work_order", "std_hours", "act_hours", "achievement",
        below(t - Decimal(str(severe_gap))).alias("severe"), "page_id")


def monthly_labor_trend(day_rows: DataFrame, daily: DataFrame) -> DataFrame:
    """Per department-month, each center's daily achievement from the
    month's first to last workday."""
    spans = (daily.filter(F.col("is_workday"))
             .groupBy("plant", "dept", month_start(F.col("work_date")).alias("month"))
             .agg(F.min("work_date").alias("_first"), F.max("work_date").alias("_last")))
    trend = center_daily_achievement(day_rows).withColumn(
        "month", month_start(F.col("post_date")))
    return (trend.join(spans, ["plant", "dept", "month"])
            .filter(F.col("post_date").between(F.col("_first"), F.col("_last")))
            .select("plant", "dept", "month", "work_center", "post_date", "achievement"))


def center_series(day_rows: DataFrame) -> DataFrame:
    """One date-ordered (post_date, achievement) series per center, with the
    center's rank by first appearance within its plant and department.

    A series holds one element per posting day, so its length is bounded
    by the calendar, not by the data volume.
    """
    daily = center_daily_achievement(day_rows)
    series = (daily.groupBy(*CENTER_KEY)
              .agg(F.min("post_date").alias("first_date"),
                   F.array_sort(F.collect_list(F.struct("post_date", "achievement")))
                   .alias("series")))
    order = Window.partitionBy("plant", "dept").orderBy("first_date", "work_center")
    return series.select(*CENTER_KEY, "first_date",
                         F.row_number().over(order).cast("int").alias("center_order"),
                         "series")


def worst_centers_monthly(day_rows: DataFrame, top: int = 3) -> DataFrame:
    """Each plant's ``top`` lowest monthly achievements by work center."""
    monthly = (day_rows
               .groupBy("plant", "dept", "work_center",
                        month_start(F.col("post_date")).alias("month"))
               .agg(F.sum("std_hours").alias("_std"), F.sum("act_hours").alias("_act"))
               .withColumn("achievement", achievement(F.col("_std"), F.col("_act")))
               .filter(F.col("achievement").isNotNull()))
    rank = Window.partitionBy("plant", "month").orderBy("achievement", "dept", "work_center")
    return (monthly.withColumn("rank", F.row_number().over(rank).cast("int"))
            .filter(F.col("rank") <= top)
            .select("plant", "month", "rank", "dept", "work_center", "achievement"))


def monthly_achievement(day_rows: DataFrame) -> DataFrame:
    """Achievement per plant, dept and month over all centers."""
    return (day_rows.groupBy("plant", "dept", month_start(F.col("post_date")).alias("month"))
            .agg(F.sum("std_hours").alias("_std"), F.sum("act_hours").alias("_act"))
            .select("plant", "dept", "month",
                    achievement(F.col("_std"), F.col("_act")).alias("achievement")))


def labor_order_outliers(order_rows: DataFrame, min_postings: int = 20,
                         z_limit: float = 3.0) -> DataFrame:
    """Work-order postings whose achievement is more than ``z_limit``
    sample standard deviations from their work center's mean, for centers
    with at least ``min_postings`` postings with both hours (actual > 0).

    Center statistics come from a partial aggregation joined back to the
    postings (the small side is broadcast by adaptive execution), so a very
    busy center is not gathered into one task.
    """
    rated = (order_rows.filter(F.col("std_hours").isNotNull() & F.col("act_hours").isNotNull()
                               & (F.col("act_hours") != 0))
             .withColumn("achievement", F.col("std_hours").cast("double")
                         / F.col("act_hours").cast("double")))
    stats = (rated.groupBy(*CENTER_KEY)
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("achievement").alias("mean"),
                  F.stddev_samp("achievement").alias("sd"))
             .filter((F.col("_n") >= min_postings) & (F.col("sd") > 0)))
    scored = rated.join(stats, CENTER_KEY).withColumn(
        "z", (F.col("achievement") - F.col("mean")) / F.col("sd"))
    return scored.filter(F.abs("z") > z_limit).select(
        *CENTER_KEY, "post_date", "work_order", "page_id", "achievement", "mean", "sd", "z")


def labor_page_reconcile(day_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Each work center's daily man-hours beside the sum of its work-order
    postings, so missing or incomplete order pages can be fetched again."""
    key = [*CENTER_KEY, "post_date"]

    def side(sums: DataFrame, name: str) -> DataFrame:
        return sums.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in key],
                           *[F.col(c).alias(f"{name}_{c}") for c in key],
                           *[F.col(c).alias(f"{name}_{c}") for c in ("std_hours", "act_hours")])

    both = side(labor_by_center(day_rows), "day").join(
        side(labor_by_center(order_rows), "order"), [f"_{c}" for c in key], "full_outer")
    unequal = F.lit(False)
    for hours in ("std_hours", "act_hours"):
        unequal |= F.coalesce(f"day_{hours}", F.lit(0)) != F.coalesce(f"order_{hours}", F.lit(0))
    status = (F.when(F.col("order_plant").isNull(), "no_orders").when(F.col("day_plant").isNull(), "no_day")
              .when(unequal, "differs").otherwise("equal"))
    return both.select(*[F.coalesce(f"day_{c}", f"order_{c}").alias(c) for c in key],
                       "day_std_hours", "day_act_hours", "order_std_hours", "order_act_hours",
                       status.alias("status"))
