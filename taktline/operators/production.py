"""Reports over the cleaned runs of all three departments.

SMT and EOL runs are keyed by sheet row (``row_no``), ASSY runs by block
(``block_id``); the union below names either one ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.dates import month_start
from taktline.functions.text import matches_all_words, order_class, strip_text
from taktline.operators.assy import load_runs_assy
from taktline.operators.runs import smt_eol_runs
from taktline.sources.upsert import ensure_checkpoint_dir

ALL_RUN_COLUMNS = ["plant", "dept", "work_date", "upload_id", "row_id", "row_no",
                   "block_id", "shift", "line", "work_order", "model", "actual_qty",
                   "input_hours", "actual_uph", "reasons", "order_class", "problem"]


def all_runs(workbooks: DataFrame, run_rows: DataFrame, assy_rows: DataFrame) -> DataFrame:
    """Cleaned runs of SMT, EOL and ASSY in one table.

    ASSY runs report their setup and repair notes as ``reasons``.
    """
    smt_eol = smt_eol_runs(workbooks, run_rows).select(
        "plant", "dept", "work_date", "upload_id", F.col("row_no").alias("row_id"),
        "row_no", F.lit(None).cast("int").alias("block_id"), "shift", "line",
        "work_order", "model", "actual_qty", "input_hours", "actual_uph",
        "reasons", "order_class", "problem")
    assy_reasons = F.concat_ws(", ", F.when(F.col("setup_notes") != "", F.col("setup_notes")),
                               F.when(F.col("repair_notes") != "", F.col("repair_notes")))
    assy_runs = load_runs_assy(workbooks, assy_rows).select(
        "plant", "dept", "work_date", "upload_id", F.col("block_id").alias("row_id"),
        F.lit(None).cast("int").alias("row_no"), "block_id", "shift", "line",
        "work_order", "model", "actual_qty", "input_hours", "actual_uph",
        assy_reasons.alias("reasons"), "order_class", "problem")
    return smt_eol.unionByName(assy_runs)


def default_day_runs(runs: DataFrame, latest_days: DataFrame) -> DataFrame:
    """Runs on each department-month's default day."""
    days = latest_days.select("plant", "dept", "work_date")
    return (runs.join(days, ["plant", "dept", "work_date"], "left_semi")
            .select("plant", "dept", "work_date", "upload_id", "row_id", "line",
                    "work_order", "order_class", "actual_qty"))


def problem_runs(runs: DataFrame) -> DataFrame:
    """Runs that carry a downtime reason."""
    return (runs.filter(F.col("problem"))
            .select("plant", "dept", "work_date", "upload_id", "row_id", "line",
                    "work_order", "reasons"))


def runs_by_order_class(runs: DataFrame) -> DataFrame:
    """Runs and output per department-day and order class."""
    return (runs.groupBy("plant", "dept", "work_date", "order_class")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.coalesce(F.sum("actual_qty"), F.lit(0.0)).alias("actual_qty")))


SEARCH_COLUMNS = ("line", "work_order", "model", "shift", "reasons", "order_class")


def run_search(runs: DataFrame, search: str) -> DataFrame:
    """Runs where every search word occurs (ignoring case) in some column."""
    cond = matches_all_words([F.col(c) for c in SEARCH_COLUMNS], search)
    return (runs.filter(cond)
            .select("plant", "dept", "work_date", "upload_id", "row_id", "line", "work_order"))


def sorted_run_page(runs: DataFrame, page: int, size: int) -> DataFrame:
    """One page of runs sorted by output (descending) then key.

    The sort keys are dealt out by ranges of their order and stored. The
    ranges' row counts then tell which of them hold the page, so only those
    are sorted, however far back the page lies.
    """
    key = ["plant", "dept", "work_date", "upload_id", "row_id"]
    order = [F.col("actual_qty").desc_nulls_last(), *key]
    ensure_checkpoint_dir(runs.sparkSession)
    rows = (runs.select(*key, "actual_qty").repartitionByRange(*order)
            .withColumn("part", F.spark_partition_id()).checkpoint())
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    parts = (rows.groupBy("part").count().withColumn("before", before)
             .filter((F.col("before") < (page + 1) * size) & (F.col("before") + F.col("count") > page * size)))
    position = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    return (rows.join(parts, "part").select(position.alias("position"), *key, "actual_qty")
            .filter((F.col("position") >= page * size) & (F.col("position") < (page + 1) * size)))


def model_monthly_output(runs: DataFrame) -> DataFrame:
    """Output and runs per product model and month across plants.

    A single model can hold a large share of all runs; the partial
    aggregation before the shuffle keeps that key from overloading a task.
    """
    model = F.coalesce(strip_text(F.col("model")), F.lit(""))
    return (runs.select(model.alias("model"), month_start(F.col("work_date")).alias("month"),
                        "plant", "actual_qty")
            .groupBy("model", "month")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.coalesce(F.sum("actual_qty"), F.lit(0.0)).alias("actual_qty"),
                 F.count_distinct("plant").alias("n_plants")))


def shift_output_summary(runs: DataFrame) -> DataFrame:
    """Output and input hours per department, day and normalized shift."""
    shift = F.coalesce(strip_text(F.col("shift")), F.lit(""))
    return (runs.withColumn("shift", shift)
            .groupBy("plant", "dept", "work_date", "shift")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.coalesce(F.sum("actual_qty"), F.lit(0.0)).alias("actual_qty"),
                 F.coalesce(F.sum("input_hours"), F.lit(0.0)).alias("input_hours")))


def approx_distinct_work_orders(runs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct work orders per plant, dept and month (HyperLogLog++);
    blank orders count as none."""
    named = F.when(F.col("work_order") != "", F.col("work_order"))
    return (runs.groupBy("plant", "dept", month_start(F.col("work_date")).alias("month"))
            .agg(F.approx_count_distinct(named, rsd).alias("n_orders")))


def approx_uph_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of actual UPH per line-month."""
    q = F.percentile_approx("actual_uph", [0.5, 0.9], accuracy)
    return (runs.filter(F.col("actual_uph").isNotNull())
            .groupBy("plant", "dept", "line", month_start(F.col("work_date")).alias("month"))
            .agg(q.alias("_q"))
            .select("plant", "dept", "line", "month", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def work_order_history(runs: DataFrame) -> DataFrame:
    """Each work order's first and last run day, runs, departments, output."""
    return (runs.filter(F.col("work_order") != "")
            .groupBy("work_order")
            .agg(F.min("work_date").alias("first_date"), F.max("work_date").alias("last_date"),
                 F.count(F.lit(1)).alias("n_runs"), F.count_distinct("dept").alias("n_depts"),
                 F.coalesce(F.sum("actual_qty"), F.lit(0.0)).alias("actual_qty"))
            .withColumn("order_class", order_class(F.col("work_order"))))


def summary_vs_runs_reconcile(daily: DataFrame, runs: DataFrame) -> DataFrame:
    """Summary-sheet output of each workday beside the sum of its runs."""
    per_day = (runs.groupBy("plant", "dept", "work_date")
               .agg(F.sum("actual_qty").alias("runs_qty"), F.count(F.lit(1)).alias("n_runs")))
    days = daily.filter(F.col("is_workday")).select(
        "plant", "dept", "work_date", F.coalesce("actual_qty", F.lit(0.0)).alias("summary_qty"))
    joined = days.join(per_day, ["plant", "dept", "work_date"], "left")
    return joined.select(
        "plant", "dept", "work_date", "summary_qty",
        F.coalesce("runs_qty", F.lit(0.0)).alias("runs_qty"),
        (F.col("summary_qty") - F.coalesce("runs_qty", F.lit(0.0))).alias("diff"),
        F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs"))


def reason_pareto(reasons: DataFrame, top: int = 3) -> DataFrame:
    """Most reported downtime categories per department-month."""
    counts = (reasons.groupBy("plant", "dept", month_start(F.col("work_date")).alias("month"),
                              "category")
              .agg(F.count_distinct("upload_id", "work_date", "row_no").alias("n_runs")))
    rank = Window.partitionBy("plant", "dept", "month").orderBy(
        F.col("n_runs").desc(), F.col("category"))
    return (counts.withColumn("rank", F.row_number().over(rank).cast("int"))
            .filter(F.col("rank") <= top))


EXPORT_COLUMNS = ["plant", "dept", "month", "order_class", "work_date", "upload_id",
                  "row_no", "block_id", "line", "work_order", "actual_qty"]


def export_rows(runs: DataFrame) -> DataFrame:
    """The rows an export writes: every cleaned run, with its month."""
    return runs.withColumn("month", month_start(F.col("work_date"))).select(*EXPORT_COLUMNS)
