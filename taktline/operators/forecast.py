"""Next-week daily output forecast per plant and department.

A weekday-seasonal average: the forecast for a day is the weighted mean
output of the same weekday over the department's whole history, where a
week's weight halves every ``half_life_weeks``. Non-workdays count as 0
output, so a weekday that is usually off forecasts low. This matches how
output behaves on a shift calendar (the weekday decides whether lines run),
follows recent levels and needs only one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_daily_output(daily: DataFrame, horizon_days: int = 7,
                          half_life_weeks: float = 4.0) -> DataFrame:
    """Forecast rows ``(plant, dept, forecast_date, weekday, forecast_qty,
    n_history)`` for the ``horizon_days`` days after each department's last
    daily row."""
    last = daily.groupBy("plant", "dept").agg(F.max("work_date").alias("_last"))
    age = F.floor(F.date_diff("_last", "work_date") / 7)
    history = daily.join(last, ["plant", "dept"]).select(
        "plant", "dept", "_last", F.dayofweek("work_date").alias("weekday"),
        F.pow(F.lit(0.5), age / half_life_weeks).alias("_weight"),
        F.when(F.col("is_workday"), F.coalesce("actual_qty", F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("qty"))
    by_weekday = (history.groupBy("plant", "dept", "_last", "weekday")
                  .agg(F.try_divide(F.sum(F.col("qty") * F.col("_weight")), F.sum("_weight"))
                       .alias("forecast_qty"),
                       F.count(F.lit(1)).alias("n_history")))
    horizon = (last.select("plant", "dept", F.explode(F.sequence(
                   F.date_add("_last", 1), F.date_add("_last", horizon_days)))
                   .alias("forecast_date"))
               .withColumn("weekday", F.dayofweek("forecast_date")))
    return (horizon.join(by_weekday.drop("_last"), ["plant", "dept", "weekday"], "left")
            .select("plant", "dept", "forecast_date", "weekday",
                    F.coalesce("forecast_qty", F.lit(0.0)).alias("forecast_qty"),
                    F.coalesce("n_history", F.lit(0)).cast("long").alias("n_history")))
