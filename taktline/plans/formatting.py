"""Display text for report tables: percentages, whole counts, week labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.operators.summary import week_label


def percent_text(col: Column, decimals: int = 2) -> Column:
    """Fraction as a percentage with ``decimals`` places, rounded half-up in
    decimal arithmetic (0.9876 -> '98.76%')."""
    scaled = F.round(col.cast("decimal(38,12)") * 100, decimals)
    return F.concat(scaled.cast("string"), F.lit("%"))


def whole_text(col: Column) -> Column:
    """A count as a whole number without thousands separators."""
    return F.round(col.cast("decimal(38,6)"), 0).cast("decimal(38,0)").cast("string")


def format_weekly_kpis(kpi_days: DataFrame) -> DataFrame:
    """Weekly KPI rows (with ``week_start``/``week_end``) as display text."""
    return kpi_days.select(
        "plant", "dept", "work_date",
        week_label("week_start", "week_end").alias("week_label"),
        F.dayofmonth("work_date").cast("string").alias("day"),
        whole_text(F.col("actual_qty")).alias("actual_qty_text"),
        percent_text(F.col("efficiency")).alias("efficiency_text"),
        percent_text(F.col("utilization")).alias("utilization_text"))
