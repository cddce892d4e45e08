"""Standstill of production lines around shift changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.text import strip_text
from taktline.operators import assy, runs

_SECOND = 1_000_000
_MINUTE = 60 * _SECOND
_DAY = 24 * 60 * _MINUTE
LINE = ["plant", "dept", "line"]


def clock_micros(clock: Column) -> Column:
    """Time since midnight of a sheet's clock text (``8:00``, ``08:00:30``), or
    null when it is none. ``24:00`` and texts from 1900 on, as which sheets
    show times of 24:00 and later, mean midnight."""
    text = strip_text(clock)
    parts = F.regexp_extract_all(text, F.lit(r"^([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?$"), F.lit(0))
    numbers = F.transform(F.split(F.get(parts, F.lit(0)), ":"), lambda n: n.cast("double").cast("long"))
    hour = F.get(numbers, F.lit(0))
    seconds = hour * 3600 + F.get(numbers, F.lit(1)) * 60 + F.coalesce(F.get(numbers, F.lit(2)), F.lit(0))
    return (F.when(text.startswith("1900") | text.isin("24:00", "24:00:00"), F.lit(0).cast("long"))
            .when(hour < 24, seconds * _SECOND))


def timed_runs(workbooks: DataFrame, run_rows: DataFrame, assy_rows: DataFrame) -> DataFrame:
    """Cleaned runs that have a line and readable times: plant, dept, line and
    ``since`` and ``until`` in microseconds of UTC. An end that is not after
    its start falls on the next day."""
    columns = [*LINE, "work_date", "start_clock", "end_clock"]
    every = (runs.clean_runs(runs.current_sheet_rows(workbooks, run_rows)).select(*columns)
             .unionByName(assy.clean_assy_runs(assy.current_assy_rows(workbooks, assy_rows)).select(*columns)))
    midnight = F.unix_date("work_date").cast("long") * _DAY
    timed = every.select(*LINE, (midnight + clock_micros(F.col("start_clock"))).alias("since"),
                         (midnight + clock_micros(F.col("end_clock"))).alias("until")).dropna()
    return timed.withColumn("until", F.when(F.col("until") > F.col("since"), F.col("until")).otherwise(F.col("until") + _DAY))


def shift_changes(calendar: DataFrame) -> DataFrame:
    """Instants at which one shift of a department ends and another starts:
    ``change``, the longest shifts before and after it (from ``before`` to
    ``after``) and ``margin``, the time set aside on either side."""
    shifts = calendar.select("plant", "dept", F.unix_micros("start_ts").alias("start"), F.unix_micros("end_ts").alias("end"),
                             (F.coalesce("handover_min", F.lit(0)) * _MINUTE).cast("long").alias("margin")).filter("end > start")
    ends = shifts.groupBy("plant", "dept", F.col("end").alias("change")).agg(F.min("start").alias("before"))
    starts = shifts.groupBy("plant", "dept", F.col("start").alias("change")).agg(F.max("end").alias("after"),
                                                                                 F.max("margin").alias("margin"))
    return ends.join(starts, ["plant", "dept", "change"])


def _days(since: Column, until: Column) -> Column:
    """Numbers of the days that a stretch of time touches."""
    return F.sequence(F.floor(since / _DAY), F.floor(until / _DAY))


def shift_handover_losses(timed: DataFrame, changes: DataFrame) -> DataFrame:
    """Minutes around each shift change in which a line had no run under way,
    for the lines that ran in a shift that ends there and in one that starts.

    Runs meet changes on the days that both touch, each pair once: on the first
    day they share. Runs that overlap are merged by the latest end so far.
    """
    changes = changes.withColumns({"from": F.least("before", F.col("change") - F.col("margin")),
                                   "to": F.greatest("after", F.col("change") + F.col("margin"))})
    spans = changes.select("*", F.explode(_days(F.col("from"), F.col("to"))).alias("day"))
    pieces = timed.distinct().select("*", F.explode(_days(F.col("since"), F.col("until"))).alias("day"))
    first_day = F.floor(F.greatest("since", "from") / _DAY)
    met = (pieces.join(spans, ["plant", "dept", "day"])
           .filter((F.col("since") < F.col("to")) & (F.col("until") > F.col("from")) & (F.col("day") == first_day)))
    # The part of a run inside the window around the change; none if it ends before it starts.
    inside = met.withColumns({"start": F.greatest("since", F.col("change") - F.col("margin")),
                              "end": F.least("until", F.col("change") + F.col("margin"))})
    inside = inside.withColumn("end", F.greatest("start", "end"))
    key = [*LINE, "change", "margin"]
    earlier = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.col("start")))
    merged = inside.withColumn("busy", F.greatest(F.col("end") - reached, F.lit(0)))
    lines = merged.groupBy(*key).agg(
        F.sum("busy").alias("busy"),
        F.bool_or((F.col("since") < F.col("change")) & (F.col("until") > F.col("before"))).alias("ran_before"),
        F.bool_or((F.col("until") > F.col("change")) & (F.col("since") < F.col("after"))).alias("ran_after"))
    return lines.filter("ran_before AND ran_after").select(
        *LINE, F.timestamp_micros("change").alias("change_ts"), (2 * F.col("margin") / _MINUTE).cast("int").alias("window_min"),
        ((2 * F.col("margin") - F.col("busy")) / _MINUTE).alias("loss_min"))
