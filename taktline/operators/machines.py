"""Machine stops per month, and machine output beside the day sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.dates import month_start, utc_date
from taktline.operators.stations import machine_state_intervals, machine_utilization_daily, run_output


def machine_reliability(events: DataFrame) -> DataFrame:
    """How often each machine stops for each cause in a month, how long its
    stops last and how long it runs per stop.

    Every interval in another state than RUN is a stop. It counts wholly in
    the month in which it starts.
    """
    month = month_start(utc_date(F.col("start_ts"))).alias("month")
    states = (machine_state_intervals(events).groupBy("plant", "machine", month, F.col("state").alias("cause"))
              .agg(F.count("*").alias("n_stops"), F.sum("minutes").alias("stop_min")))
    ran = F.sum(F.when(F.col("cause") == "RUN", F.col("stop_min"))).over(Window.partitionBy("plant", "machine", "month"))
    return (states.withColumn("run_min", F.coalesce(ran, F.lit(0.0))).filter(F.col("cause") != "RUN")
            .select("plant", "machine", "month", "cause", "n_stops", "stop_min",
                    (F.col("stop_min") / F.col("n_stops")).alias("mean_stop_min"), "run_min",
                    (F.col("run_min") / F.col("n_stops")).alias("run_min_per_stop")))


def sheet_vs_machine_output(sheet_runs: DataFrame, station_runs: DataFrame, events: DataFrame) -> DataFrame:
    """What operators entered per line and day beside what the machine of the
    same name reported. A source without the line and day leaves nulls."""
    key = ["plant", "line", "work_date"]
    entered = (sheet_runs.filter(F.col("line").isNotNull()).groupBy(*key)
               .agg(*[F.coalesce(F.sum(source), F.lit(0.0)).alias(c)
                      for c, source in (("sheet_qty", "actual_qty"), ("sheet_hours", "input_hours"))]))
    made = (station_runs.groupBy("plant", F.col("machine").alias("line"), F.col("run_date").alias("work_date"))
            .agg(F.coalesce(F.sum(run_output().cast("long")), F.lit(0)).alias("machine_qty")))
    ran = (machine_utilization_daily(events)
           .groupBy("plant", F.col("machine").alias("line"), F.col("day").alias("work_date"))
           .agg((F.sum("run_minutes") / 60).alias("run_hours")))
    return entered.join(made, key, "full_outer").join(ran, key, "full_outer").select(
        *key, "sheet_qty", "sheet_hours", "machine_qty", "run_hours")
