"""Station run reports and machine state distributions.

Station runs are reported by the SMT, ICT, ATE and OPT machines; machine
state events record how long each machine spent in each state. Event feeds
deliver some events twice (identical rows), so every state report starts
from one row per event id; that de-duplication is the only shuffle keyed by
event, and later aggregations are partial (map-side) first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.dates import as_date, utc_date, week_monday
from taktline.functions.text import order_class, strip_text

STATE_KEY = ["plant", "station"]


def run_output() -> Column:
    """Output counted per run: AOI output for SMT, output_qty otherwise."""
    return F.when(F.col("station") == "SMT", F.col("aoi_output")).otherwise(F.col("output_qty"))


def station_performance(runs: DataFrame) -> DataFrame:
    """Output against target per station run.

    OPT compares with its standard output (0 when that is missing or 0);
    other stations with the target (null when missing or 0).
    """
    out = run_output().cast("long")
    std = F.col("std_output")
    tgt = F.col("target_qty")
    perf = (F.when(F.col("station") == "OPT",
                   F.when(F.coalesce(std, F.lit(0.0)) == 0, F.lit(0.0))
                   .otherwise(out.cast("double") / std))
            .otherwise(F.when(tgt != 0, out.cast("double") / tgt)))
    return runs.select(
        "run_id", "plant", "station", "machine", "run_date", "work_order",
        out.alias("output"), perf.alias("performance"),
        order_class(F.col("work_order")).alias("order_class"),
    ).withColumn("below_target", F.col("performance") < 1)


def station_daily(runs: DataFrame) -> DataFrame:
    """Daily target and output sums per plant and station, and efficiency."""
    sums = (runs.groupBy("plant", "station", "run_date")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.coalesce(F.sum(F.col("target_qty").cast("long")), F.lit(0)).alias("target_qty"),
                 F.coalesce(F.sum(run_output().cast("long")), F.lit(0)).alias("output")))
    return sums.withColumn("efficiency", F.when(
        F.col("target_qty") != 0, F.col("output") / F.col("target_qty")))


def running_performance(runs: DataFrame) -> DataFrame:
    """Target and output sums per plant, day, machine and work order."""
    sums = (runs.groupBy("plant", "run_date", "machine", "work_order")
            .agg(F.coalesce(F.sum(F.col("target_qty").cast("long")), F.lit(0)).alias("target_qty"),
                 F.coalesce(F.sum(run_output().cast("long")), F.lit(0)).alias("output")))
    return sums.withColumn("performance", F.when(
        F.col("target_qty") != 0, F.col("output") / F.col("target_qty")))


def normalize_events(events: DataFrame) -> DataFrame:
    """Per-row cleanup of state events: trimmed upper-case state and the
    UTC day of the event's start."""
    return events.withColumns({
        "state": F.upper(strip_text(F.col("state"))),
        "day": utc_date(F.col("start_ts")),
    })


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event id (repeated deliveries are identical copies)."""
    return normalize_events(events.dropDuplicates(["event_id"]))


def _minutes() -> list[Column]:
    return [F.coalesce(F.sum("duration_min"), F.lit(0.0)).alias("minutes"),
            F.count(F.lit(1)).alias("n_events")]


def state_distribution_daily(events: DataFrame) -> DataFrame:
    """Minutes and event count per plant, station, day and state."""
    return state_minutes(unique_events(events))


def state_minutes(events: DataFrame) -> DataFrame:
    """Daily minutes of events that are normalized and unique already."""
    return events.groupBy(*STATE_KEY, "day", "state").agg(*_minutes())


def station_days(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Each station's days within their Monday-to-Sunday week: target, output
    and efficiency of its runs beside the time it ran, was held or was idle."""
    def minutes(state: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("state") == state, F.col("minutes"))), F.lit(0.0))

    states = state_distribution_daily(events).groupBy(*STATE_KEY, "day").agg(
        (minutes("RUN") / 60).alias("run_hours"), minutes("HOLD_M").alias("hold_min"),
        minutes("IDLE").alias("idle_min"))
    days = station_daily(runs).withColumnRenamed("run_date", "day").join(
        states, [*STATE_KEY, "day"], "full_outer")
    monday = week_monday(F.col("day"))
    return days.select(
        *STATE_KEY, "day", monday.alias("week_start"),
        F.concat_ws(" ~ ", monday.cast("string"), F.date_add(monday, 6).cast("string")).alias("week_label"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("target_qty", "output")],
        "efficiency", (F.col("efficiency") < 1).alias("below_target"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("run_hours", "hold_min", "idle_min")])


def state_distribution_weekly(events: DataFrame) -> DataFrame:
    """Minutes per plant, station, Monday-to-Sunday week and state; weeks
    cross month ends."""
    weekly = (unique_events(events).withColumn("week_start", week_monday(F.col("day")))
              .groupBy(*STATE_KEY, "week_start", "state").agg(*_minutes()))
    return weekly.select(*STATE_KEY, "week_start",
                         F.date_add("week_start", 6).alias("week_end"),
                         "state", "minutes", "n_events")


def default_periods(as_of) -> dict[str, tuple]:
    """Report periods relative to ``as_of``: yesterday, yesterday's
    Monday-based week and month to date (empty on the 1st)."""
    today = as_date(as_of)
    y = today - dt.timedelta(days=1)
    monday = y - dt.timedelta(days=y.weekday())
    return {"day": (y, y), "week": (monday, monday + dt.timedelta(days=6)),
            "month": (today.replace(day=1), y)}


def default_period_states(events: DataFrame, as_of) -> DataFrame:
    """State distribution for the default periods of ``as_of``.

    Each event is tagged with every period containing its day and exploded
    once, so the three periods share a single scan and aggregation. The
    scan is bounded to the union of the periods.
    """
    periods = {k: v for k, v in default_periods(as_of).items() if v[0] <= v[1]}
    if not periods:
        lo = hi = as_date(as_of)
    else:
        lo = min(v[0] for v in periods.values())
        hi = max(v[1] for v in periods.values())
    lo_ts = dt.datetime.combine(lo, dt.time(), dt.timezone.utc)
    hi_ts = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    bounded = events.filter((F.col("start_ts") >= F.lit(lo_ts)) & (F.col("start_ts") < F.lit(hi_ts)))
    tags = [F.when(F.col("day").between(F.lit(s), F.lit(e)), F.lit(name))
            for name, (s, e) in periods.items()]
    tagged = unique_events(bounded).withColumn(
        "period", F.explode(F.filter(F.array(*tags, F.lit(None).cast("string")),
                                     lambda p: p.isNotNull())))
    return tagged.groupBy("period", *STATE_KEY, "state").agg(*_minutes())


def machine_utilization_daily(events: DataFrame) -> DataFrame:
    """Share of each machine's recorded minutes per day spent in RUN."""
    sums = (unique_events(events)
            .groupBy(*STATE_KEY, "machine", "day")
            .agg(F.coalesce(F.sum("duration_min"), F.lit(0.0)).alias("total_minutes"),
                 F.coalesce(F.sum(F.when(F.col("state") == "RUN", F.col("duration_min"))),
                            F.lit(0.0)).alias("run_minutes")))
    return sums.withColumn("utilization", F.when(
        F.col("total_minutes") != 0, F.col("run_minutes") / F.col("total_minutes")))


def _plus_minutes(ts: Column, minutes: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.round(minutes * 60_000_000).cast("long"))


def machine_state_intervals(events: DataFrame) -> DataFrame:
    """Merge each machine's consecutive same-state events into intervals.

    Events are ordered per (plant, machine) by (start_ts, event_id). So that
    a machine with a long history does not land in one task, ordering work
    is done per machine-day: each day's events collapse into local runs of
    one state. Runs strictly inside a day are final intervals. Only each
    day's first and last run (at most two rows per machine-day) are ordered
    across days, to join runs that continue past midnight, and aggregated
    into intervals. Both paths start from the same local runs, so the events
    are scanned and shuffled once.
    """
    key = F.struct("start_ts", "event_id")
    ev = unique_events(events).select("plant", "machine", "event_id", "state",
                                      "start_ts", "duration_min", "day")
    per_day = Window.partitionBy("plant", "machine", "day").orderBy("start_ts", "event_id")
    prev = F.lag("state").over(per_day)
    ev = ev.withColumn("_change", F.when(prev.isNull() | (prev != F.col("state")), key))
    ev = ev.withColumn("_run", F.last("_change", ignorenulls=True).over(
        per_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ends = _plus_minutes(F.col("start_ts"), F.col("duration_min"))
    runs = (ev.groupBy("plant", "machine", "day", "_run")
            .agg(F.first("state").alias("state"), F.count(F.lit(1)).alias("n_events"),
                 F.sum("duration_min").alias("minutes"), F.max(ends).alias("end_ts")))
    whole_day = Window.partitionBy("plant", "machine", "day")
    runs = runs.withColumns({
        "_first": F.col("_run") == F.min("_run").over(whole_day),
        "_last": F.col("_run") == F.max("_run").over(whole_day),
    })
    cols = ["plant", "machine", "state", "n_events", "minutes", "end_ts"]
    inside = runs.filter(~F.col("_first") & ~F.col("_last")).select(
        *cols, F.col("_run").alias("_interval"))

    # Day edges in time order: a day's first run continues the run before
    # it (the previous day's last) when the state is the same; an interval
    # starts at the latest edge run that does not continue.
    along = Window.partitionBy("plant", "machine").orderBy("day", "_run")
    edges = runs.filter(F.col("_first") | F.col("_last"))
    continues = F.col("_first") & F.coalesce(
        F.lag("state").over(along) == F.col("state"), F.lit(False))
    edges = edges.withColumn("_anchor", F.when(~continues, F.col("_run")))
    edges = edges.withColumn("_interval", F.last("_anchor", ignorenulls=True).over(
        along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stitched = (edges.groupBy("plant", "machine", "_interval")
                .agg(F.first("state").alias("state"), F.sum("n_events").alias("n_events"),
                     F.sum("minutes").alias("minutes"), F.max("end_ts").alias("end_ts"))
                .select(*cols, "_interval"))
    return (inside.unionByName(stitched)
            .select("plant", "machine", F.col("_interval.start_ts").alias("start_ts"), "state",
                    "end_ts", "n_events",
                    F.coalesce(F.col("minutes"), F.lit(0.0)).alias("minutes")))

# Each department's stations, the one it shows by default first.
STATIONS = {"SMT": ("SMT", "ICT"), "EOL": ("ATE", "OPT")}


def select_station(df: DataFrame, station: str, dept: str = "SMT") -> DataFrame:
    """Rows of one station type; an unknown name means the department's first."""
    known = any(station in stations for stations in STATIONS.values())
    return df.filter(F.col("station") == (station if known else STATIONS[dept][0]))


def station_report(runs: DataFrame, events: DataFrame, station: str, grain: str,
                   as_of, dept: str = "SMT") -> dict[str, DataFrame]:
    """The station page for ``grain`` ('day', 'week' or 'month') of the
    default period before ``as_of``: state minutes, plus per-run
    performance for a day or daily efficiency for a week."""
    period = default_periods(as_of)[grain]
    lo, hi = period
    states = (default_period_states(select_station(events, station, dept), as_of)
              .filter(F.col("period") == grain).drop("period"))
    out = {"states": states}
    in_period = F.col("run_date").between(F.lit(lo), F.lit(hi))
    if grain == "day":
        out["runs"] = station_performance(select_station(runs, station, dept).filter(in_period))
    elif grain == "week":
        out["days"] = station_daily(select_station(runs, station, dept).filter(in_period))
    return out


def station_state_oee(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Per plant, station, machine and day: output over target from the
    station runs beside the running share of recorded minutes from the
    state events, the performance and availability parts of OEE. Days seen
    in only one source keep nulls for the other."""
    perf = (runs.groupBy("plant", "station", "machine", F.col("run_date").alias("day"))
            .agg(F.coalesce(F.sum(F.col("target_qty").cast("long")), F.lit(0)).alias("target_qty"),
                 F.coalesce(F.sum(run_output().cast("long")), F.lit(0)).alias("output")))
    perf = perf.withColumn("performance", F.when(
        F.col("target_qty") != 0, F.col("output") / F.col("target_qty")))
    avail = machine_utilization_daily(events).select(
        "plant", "station", "machine", "day", "total_minutes", "run_minutes",
        F.col("utilization").alias("run_share"))
    return perf.join(avail, ["plant", "station", "machine", "day"], "full_outer").select(
        "plant", "station", "machine", "day", "target_qty", "output", "performance",
        "total_minutes", "run_minutes", "run_share")
