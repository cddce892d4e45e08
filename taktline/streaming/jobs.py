"""Structured Streaming jobs.

Each job reads one raw table as a file stream (new files in the folder are
new arrivals), keeps its progress and state in a checkpoint under the
cluster's shared folder (``spark.checkpoint.dir``), writes its table there
too, and runs to completion on the data available (``availableNow``).
A job started again resumes from its checkpoint: data already processed is
not processed twice, and every sink is idempotent per micro-batch, so a
batch replayed after a failure rewrites the same result.

The ``run_*`` functions take explicit folders; the ``(spark, base_dir)``
jobs at the bottom place their state under the shared folder, keyed by the
source folder, and return the resulting table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taktline.operators import stations
from taktline.operators.summary import daily_rows_of, daily_summary, summary_rows_of
from taktline.session import shared_dir
from taktline.sources import labor_pages
from taktline.sources.sinks import write_partitioned
from taktline.sources.tables import conform, read_table, table_path
from taktline.sources.upsert import read_if_exists, read_upserted, upsert_by_key
from taktline.sources.uploads import MONTH_KEY

# The daily table is partitioned by department-month; a plant's month is
# replaced inside its partition by the keyed upsert.
PARTITIONS = ["dept", "year", "month"]

# Plants are dealt into so many groups, which partition the larger tables beside
# the time: their folders then follow the calendar, however many plants report.
PLANT_GROUPS = 8

# Labor tables are partitioned by department, month and group of plants: a page
# refetch rewrites only its group's month, not every plant's.
LABOR_PARTITIONS = ["dept", "month", "plant_group"]

# Version of the stream tables' layout; a job resumes only from state
# written with the same layout.
STATE_LAYOUT = "v7"


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the files of raw table ``name`` in ``folder``: files named after
    the table, or the part files of folders named so."""
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = (spark.readStream.schema(spark.read.parquet(path).schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    return conform(reader.parquet(path), name)


def plant_group() -> Column:
    """The group whose partitions hold a plant's rows."""
    return F.pmod(F.hash("plant"), F.lit(PLANT_GROUPS))


def _cached(apply):
    """Run a micro-batch sink on the batch kept in memory: the sinks act on
    the batch several times and should read its files once."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def _run(writer, checkpoint: str) -> None:
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# Workbook refresh ---------------------------------------------------------

# Uploads whose summary rows share a folder of the clustered copy. Upload ids
# count up, so the uploads of one micro-batch lie in few folders.
UPLOADS_PER_SPAN = 1000


def _span(upload_id: Column) -> Column:
    return F.floor(upload_id / UPLOADS_PER_SPAN).cast("long")


def run_summary_clustering(spark: SparkSession, summary_rows: DataFrame, root: str) -> DataFrame:
    """Copy newly arrived summary rows to ``<root>/summary_rows``, in folders
    by ranges of uploads, and return the copy with its column ``span``."""
    path = f"{root}/summary_rows"
    rows = summary_rows.withColumn("span", _span(F.col("upload_id")))
    _run(rows.repartition("span").writeStream.format("parquet").partitionBy("span").option("path", path),
         f"{root}/_summary_checkpoint")
    return spark.read.schema(rows.schema).parquet(path)


def summary_rows_near(summary_rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Only the folders of a clustered copy that hold rows of ``uploads``; a
    table without folders is returned whole."""
    if "span" not in summary_rows.columns:
        return summary_rows
    spans = uploads.select(_span(F.col("upload_id")).alias("span")).distinct().collect()  # one number per folder
    return summary_rows.filter(F.col("span").isin([r.span for r in spans])).drop("span")


def run_workbook_refresh(spark: SparkSession, uploads: DataFrame, summary_rows: DataFrame,
                         root: str) -> None:
    """Keep ``<root>/daily`` current as workbook uploads arrive.

    Per micro-batch, the newest upload of each department-month in the
    batch replaces that month's rows unless the table already holds a newer
    upload (an older upload changes nothing). ``<root>/uploads`` records the
    current upload per month. Of ``summary_rows`` as returned by
    :func:`run_summary_clustering`, a micro-batch reads only its uploads' folders.
    """
    daily_path, uploads_path = f"{root}/daily", f"{root}/uploads"

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest = Window.partitionBy(*MONTH_KEY).orderBy(
            F.col("uploaded_at").desc(), F.col("upload_id").desc())
        best = (batch.withColumn("_rank", F.row_number().over(latest))
                .filter("_rank = 1")
                .select("upload_id", *MONTH_KEY, "uploaded_at",
                        F.struct("uploaded_at", "upload_id").alias("_version"),
                        F.concat_ws("|", *MONTH_KEY).alias("_key")))
        keys = best.select("_key", "_version", *PARTITIONS, "upload_id", "uploaded_at")
        dated = summary_rows_of(best.select("upload_id", *MONTH_KEY), summary_rows_near(summary_rows, best))
        rows = (daily_rows_of(dated)
                .join(best.select("upload_id", "_key", "_version", "year", "month"), "upload_id"))
        upsert_by_key(spark, daily_path, keys, rows, "_key", "_version", PARTITIONS)
        upsert_by_key(spark, uploads_path, keys, keys, "_key", "_version", ["dept"])

    _run(uploads.writeStream.foreachBatch(_cached(apply)), f"{root}/_checkpoint")


def refreshed_daily(spark: SparkSession, root: str) -> DataFrame | None:
    """The daily table kept by :func:`run_workbook_refresh`: rows of the
    current upload of each department-month. None before the first upload."""
    daily, uploads = (read_upserted(spark, f"{root}/{name}") for name in ("daily", "uploads"))
    return None if daily is None else daily.join(uploads.select("upload_id"), "upload_id", "left_semi")


# Labor page ingest --------------------------------------------------------

def _query_key():
    return F.concat_ws("|", "kind", "plant", "query_dept",
                       F.coalesce("query_center", F.lit("")),
                       F.col("query_date").cast("string"))


def run_labor_page_ingest(spark: SparkSession, pages: DataFrame, root: str) -> None:
    """Extract labor pages as they are fetched into ``<root>/labor_day`` and
    ``<root>/labor_order``, upserting by query: a query's rows come from its
    latest usable page. Failed and table-less pages go to
    ``<root>/skipped_pages`` (one folder per micro-batch, rewritten on replay).
    """
    def store(chosen: DataFrame, batch_id: int) -> None:
        for kind, extract in (("day", labor_pages.day_rows_of),
                              ("order", labor_pages.order_rows_of)):
            pages_k = chosen.filter(F.col("kind") == kind)
            keys = pages_k.select("_key", "_version", *LABOR_PARTITIONS)
            rows = extract(pages_k, "_key", "_version", "month")
            upsert_by_key(spark, f"{root}/labor_{kind}", keys, rows, "_key", "_version",
                          LABOR_PARTITIONS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_partitioned(labor_pages.skipped_pages(batch).withColumn("batch_id", F.lit(batch_id)),
                          f"{root}/skipped_pages", ["batch_id"])
        chosen = (labor_pages.latest_usable_pages(batch)
                  .withColumns({"_key": _query_key(),
                                "_version": F.struct("fetched_at", "page_id"),
                                "dept": F.col("query_dept"),
                                "month": F.trunc("query_date", "month"),
                                "plant_group": plant_group()}))
        # Kept are the parsed cells of the chosen pages, not the HTML of all.
        _cached(store)(chosen, batch_id)

    _run(pages.writeStream.foreachBatch(apply), f"{root}/_checkpoint")


# Machine state events -----------------------------------------------------

def late_events(events: DataFrame, hours: int = 24):
    """True when an event arrived more than ``hours`` after it ended; one
    without a duration ended when it started."""
    ended = stations._plus_minutes(F.col("start_ts"), F.coalesce("duration_min", F.lit(0.0)))
    return F.col("arrival_ts") > ended + F.expr(f"interval {hours} hours")


def _land_events(spark: SparkSession, events: DataFrame, path: str, by: list[str]) -> None:
    """Append the events that the partitions they belong to do not hold yet,
    so a replayed batch adds nothing."""
    new = events.dropDuplicates(["event_id"])
    landed = read_if_exists(spark, path)
    if landed is not None:
        held = landed.join(new.select(*by).distinct(), by, "left_semi").select("event_id")
        new = new.join(held, "event_id", "left_anti")
    # Folders cost more than their few rows, so all tasks share them, however little they hold.
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    new.repartition(writers, *by).write.mode("append").partitionBy(*by).parquet(path)


def run_state_distribution(spark: SparkSession, events: DataFrame, root: str,
                           late_hours: int = 24, disorder: str = "1 day") -> None:
    """Daily state minutes per plant, station and state from the event stream.

    Late events (arrived more than ``late_hours`` after they ended) go to
    ``<root>/quarantine``. All others count, however long ago they started:
    the watermark follows their arrival, which may be out of order by up to
    ``disorder``. State holds the events and sums of the last arrival days only.
    Each micro-batch writes the sums that it changed to ``<root>/sums``, one
    folder per batch; see :func:`state_distribution`.
    """
    events = stations.normalize_events(events)
    late = late_events(events, late_hours)
    _run(events.filter(late).writeStream.format("parquet").option("path", f"{root}/quarantine"),
         f"{root}/_quarantine_checkpoint")
    # Copies of an event are identical, so they share their time of arrival.
    sums = (events.filter(~late).withWatermark("arrival_ts", disorder)
            .dropDuplicates(["event_id", "arrival_ts"])
            .groupBy(F.window("arrival_ts", "1 day").alias("arrived"), *stations.STATE_KEY, "day", "state")
            .agg(F.sum("duration_min").alias("minutes"), F.count(F.lit(1)).alias("n_events")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_partitioned(batch.withColumns({"arrived": F.col("arrived.start"), "batch_id": F.lit(batch_id)}),
                          f"{root}/sums", ["batch_id"])

    _run(sums.writeStream.outputMode("update").foreachBatch(apply), f"{root}/_checkpoint")


def state_distribution(spark: SparkSession, root: str) -> DataFrame | None:
    """The daily minutes kept by :func:`run_state_distribution`: the latest sums
    of each arrival day, added up. None before the first event."""
    sums = read_if_exists(spark, f"{root}/sums")
    if sums is None:
        return None
    key = [*stations.STATE_KEY, "day", "state"]
    latest = sums.groupBy("arrived", *key).agg(F.max_by(F.struct("minutes", "n_events"), "batch_id").alias("last"))
    return latest.groupBy(*key).agg(F.coalesce(F.sum("last.minutes"), F.lit(0.0)).alias("minutes"),
                                    F.sum("last.n_events").alias("n_events"))


def run_machine_state_ingest(spark: SparkSession, events: DataFrame, root: str) -> None:
    """Land the event feed in ``<root>/events`` partitioned by plant (in groups,
    see :func:`plant_group`) and day, one row per event id, however late or
    often an event arrives."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        events = stations.normalize_events(batch).withColumn("plant_group", plant_group())
        _land_events(spark, events, f"{root}/events", ["plant_group", "day"])

    _run(events.writeStream.foreachBatch(_cached(apply)), f"{root}/_checkpoint")


# Station runs -------------------------------------------------------------

def run_station_performance(spark: SparkSession, runs: DataFrame, root: str,
                            lateness: str | None = None) -> None:
    """Running target and output per plant, day, machine and work order,
    upserted into ``<root>/running`` as runs arrive (update mode).

    By default no watermark is set: a run may arrive for any day and the
    result equals the batch sums over all runs, so every group stays in
    state (use the RocksDB state store for large histories). With
    ``lateness`` (e.g. ``"14 days"``) the run day is watermarked: groups
    older than the latest day seen minus ``lateness`` leave the state and
    runs arriving for them afterwards are ignored.
    """
    if lateness is not None:
        runs = (runs.withColumn("_day_ts", F.col("run_date").cast("timestamp"))
                .withWatermark("_day_ts", lateness))
        keys = ["plant", "_day_ts", "run_date", "machine", "work_order"]
    else:
        keys = ["plant", "run_date", "machine", "work_order"]
    sums = (runs.groupBy(*keys)
            .agg(F.sum(F.col("target_qty").cast("long")).alias("target_qty"),
                 F.sum(stations.run_output().cast("long")).alias("output")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop("_day_ts").withColumns({
            "_key": F.concat_ws("|", "plant", F.col("run_date").cast("string"), "machine",
                                "work_order"),
            "_version": F.lit(batch_id).cast("long"),
            "month": F.trunc("run_date", "month")})
        upsert_by_key(spark, f"{root}/running", rows.select("_key", "_version", "month"),
                      rows, "_key", "_version", ["month"])

    _run(sums.writeStream.outputMode("update").foreachBatch(_cached(apply)), f"{root}/_checkpoint")


# Machine board ------------------------------------------------------------

def machine_days(events: DataFrame) -> DataFrame:
    """What the board needs of each machine's day: its last event, the latest
    one with a work order, minutes run, and since when the last state holds."""
    key = F.struct("start_ts", "event_id")
    day = ["plant", "machine", "day"]
    whole = Window.partitionBy(*day)
    events = (events.withColumn("last", F.max_by("state", key).over(whole))
              .withColumn("other", F.max(F.when(F.col("state") != F.col("last"), key)).over(whole)))
    return events.groupBy(*day).agg(
        F.max(F.struct("start_ts", "event_id", "station", "state")).alias("latest"),
        F.max(F.when(F.col("work_order").isNotNull(), F.struct("start_ts", "event_id", "work_order"))).alias("order"),
        F.coalesce(F.sum(F.when(F.col("state") == "RUN", F.col("duration_min"))), F.lit(0.0)).alias("run_min"),
        F.min(F.when(F.col("other").isNull() | (key > F.col("other")), F.col("start_ts"))).alias("since_ts"),
        F.max("other").isNull().alias("unchanged"))


def board_of(days: DataFrame) -> DataFrame:
    """One row per machine from its days; a state that fills whole days holds
    since the day in which it began."""
    along = Window.partitionBy("plant", "machine").orderBy("day")
    continues = F.col("unchanged") & (F.lag("latest.state").over(along) == F.col("latest.state"))
    began = F.when(~F.coalesce(continues, F.lit(False)), F.col("since_ts"))
    since = F.last("began", ignorenulls=True).over(along)
    return (days.withColumn("began", began).withColumn("since", since)
            .groupBy("plant", "machine")
            .agg(F.max_by(F.struct("latest", "since", "run_min"), "day").alias("now"), F.max("order").alias("order"))
            .select("plant", "machine", "now.latest.station", "now.latest.state", F.col("now.since").alias("since_ts"),
                    F.col("now.latest.start_ts").alias("last_start_ts"), "order.work_order", "now.run_min"))


def run_machine_board(spark: SparkSession, events: DataFrame, root: str) -> None:
    """Keep ``<root>/board`` current as machine events arrive.

    Events are landed once each. The days that a micro-batch touches are
    summed up again from them, and the board rows of its machines follow from
    those machines' days, so late events count wherever they belong.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = stations.normalize_events(batch).withColumns({"month": F.trunc("day", "month"), "plant_group": plant_group()})
        _land_events(spark, fresh, f"{root}/events", ["plant_group", "month"])
        version = F.lit(batch_id).cast("long").alias("_version")
        landed = read_if_exists(spark, f"{root}/events")
        if landed is None:
            return
        touched = fresh.select("plant_group", "month", "plant", "machine", "day").distinct()
        days = machine_days(landed.join(touched, touched.columns, "left_semi")).select(
            "*", F.concat_ws("|", "plant", "machine", "day").alias("_key"), version, F.trunc("day", "month").alias("month"),
            plant_group().alias("plant_group"))
        upsert_by_key(spark, f"{root}/days", days.select("_key", "_version", "plant_group", "month"), days,
                      "_key", "_version", ["plant_group", "month"])
        kept = read_upserted(spark, f"{root}/days")
        board = board_of(kept.join(touched.select("plant", "machine").distinct(), ["plant", "machine"], "left_semi")).select(
            "*", F.concat_ws("|", "plant", "machine").alias("_key"), version, plant_group().alias("plant_group"))
        upsert_by_key(spark, f"{root}/board", board.select("_key", "_version", "plant_group"), board,
                      "_key", "_version", ["plant_group"])

    _run(events.writeStream.foreachBatch(_cached(apply)), f"{root}/_checkpoint")


# Jobs over a data folder --------------------------------------------------

def state_root(spark: SparkSession, job: str, source: str) -> str:
    """Where a job keeps its checkpoint and tables for a given source folder."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/taktline/{STATE_LAYOUT}/{job}/{digest}"


def stream_workbook_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Daily table kept current by streaming workbook uploads."""
    root = state_root(spark, "workbook_refresh", base)
    summary_rows = run_summary_clustering(spark, table_stream(spark, base, "summary_rows"), root)
    run_workbook_refresh(spark, table_stream(spark, base, "workbooks"), summary_rows, root)
    daily = refreshed_daily(spark, root)
    if daily is None:
        daily = daily_summary(read_table(spark, base, "workbooks"), read_table(spark, base, "summary_rows")).limit(0)
    return daily.select("plant", "dept", "work_date", "upload_id", "is_workday", "planned_hours",
                        "actual_qty", "target_qty")


def stream_labor_page_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Labor-day table kept current by streaming page fetches."""
    root = state_root(spark, "labor_page_ingest", base)
    run_labor_page_ingest(spark, table_stream(spark, base, "labor_pages"), root)
    day = read_upserted(spark, f"{root}/labor_day")
    if day is None:
        return labor_pages.labor_day_rows(read_table(spark, base, "labor_pages")).limit(0)
    return day.select("plant", "dept", "post_date", "work_center", "order_type",
                      "std_hours", "act_hours", "page_id")


def stream_state_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Daily state minutes maintained from the machine event stream."""
    root = state_root(spark, "state_distribution", base)
    run_state_distribution(spark, table_stream(spark, base, "machine_states"), root)
    daily = state_distribution(spark, root)
    if daily is None:
        daily = stations.state_distribution_daily(read_table(spark, base, "machine_states")).limit(0)
    return daily.select("plant", "station", "day", "state", "minutes", "n_events")


def machine_state_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Clean machine event table landed from the event stream."""
    root = state_root(spark, "machine_state_ingest", base)
    run_machine_state_ingest(spark, table_stream(spark, base, "machine_states"), root)
    landed = read_if_exists(spark, f"{root}/events")
    if landed is None:
        landed = stations.unique_events(read_table(spark, base, "machine_states")).limit(0)
    return landed.select(
        "event_id", "plant", "station", "machine", "state", "work_order", "start_ts",
        "duration_min", "arrival_ts", F.col("day").cast("date").alias("day"))


def stream_station_performance(spark: SparkSession, base: str) -> DataFrame:
    """Running output over target per day, machine and work order."""
    root = state_root(spark, "station_performance", base)
    run_station_performance(spark, table_stream(spark, base, "station_runs"), root)
    running = read_upserted(spark, f"{root}/running")
    if running is None:
        running = stations.running_performance(read_table(spark, base, "station_runs")).limit(0)
    target = F.coalesce("target_qty", F.lit(0)).cast("long")
    output = F.coalesce("output", F.lit(0)).cast("long")
    return running.select(
        "plant", "run_date", "machine", "work_order", target.alias("target_qty"),
        output.alias("output"),
        F.when(target != 0, output / target).alias("performance"))


def stream_machine_board(spark: SparkSession, base: str) -> DataFrame:
    """Present state, latest work order and minutes run of every machine."""
    root = state_root(spark, "machine_board", base)
    run_machine_board(spark, table_stream(spark, base, "machine_states"), root)
    board = read_upserted(spark, f"{root}/board")
    if board is None:
        board = board_of(machine_days(stations.unique_events(read_table(spark, base, "machine_states")))).limit(0)
    return board.select("plant", "machine", "station", "state", "since_ts", "last_start_ts", "work_order", "run_min")
