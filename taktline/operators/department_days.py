"""Reports that lay several sources side by side per department and day.

Every source is first reduced to one row per plant, department and day, so
the joins and unions below only ever meet day rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.dates import month_start
from taktline.functions.text import integer_text
from taktline.operators.assy import SHEET_KEY, current_assy_rows, label_blocks
from taktline.operators.labor import achievement
from taktline.operators.summary import LOSS_COLUMNS, weekly_kpi_days, workdays
from taktline.profiles import DEPARTMENTS

DAY = ["plant", "dept", "work_date"]
LOSSES = [category for category, _ in LOSS_COLUMNS]

# Which loss each heading of a reason cell explains.
REASON_LOSS = {
    "調機": "setup", "維修": "down", "製程異常": "process_hold", "製程": "process_hold",
    "物料異常": "material_hold", "物料": "material_hold", "借出": "loaned", "待料/.其他": "idle", "待料": "idle",
}
# The losses each department's sheets can give reasons for.
STATED_LOSSES = {
    "SMT": LOSSES,
    "EOL": ["down", "process_hold", "material_hold", "idle"],
    "ASSY": ["setup", "down"],
}


def single_workdays(daily: DataFrame) -> DataFrame:
    """Workdays, each once: of a day entered twice, the first sheet row counts."""
    rest = [c for c in daily.columns if c not in DAY]
    return (workdays(daily).groupBy(*DAY).agg(F.min_by(F.struct(*rest), "row_no").alias("day"))
            .select(*DAY, "day.*"))


def _largest_loss() -> Column:
    minutes = {c: F.coalesce(F.col(source), F.lit(0.0)) for c, source in LOSS_COLUMNS}
    most = F.greatest(*minutes.values())
    return F.when(most > 0, F.coalesce(*[F.when(m == most, F.lit(c)) for c, m in minutes.items()]))


def department_day_report(daily: DataFrame, runs: DataFrame, center_days: DataFrame) -> DataFrame:
    """Production, losses, runs and labor of each department and day.

    A day appears once if it is a workday, has a cleaned run or has labor in
    ``center_days``; what its other sources lack is null (counts are 0).
    """
    days = single_workdays(daily)
    kpis = weekly_kpi_days(days).select(*DAY, "efficiency", "utilization", "below_target")
    made = runs.groupBy(*DAY).agg(F.count("*").alias("n_runs"), F.count_if("problem").alias("n_problem_runs"),
                                  F.sum("actual_qty").alias("runs_qty"))
    labor = (center_days.filter(F.col("post_date").isNotNull())
             .groupBy("plant", "dept", F.col("post_date").alias("work_date"))
             .agg(achievement(F.sum("std_hours"), F.sum("act_hours")).alias("achievement")))
    days = days.select(*DAY, "target_qty", "actual_qty", _largest_loss().alias("top_loss"))
    return (days.join(kpis, DAY, "left").join(made, DAY, "full_outer").join(labor, DAY, "full_outer")
            .select(*DAY, "target_qty", "actual_qty", "efficiency", "utilization", "below_target", "top_loss",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_runs", "n_problem_runs")],
                    F.coalesce("runs_qty", F.lit(0.0)).alias("runs_qty"), "achievement"))


def month_close_check(workbooks: DataFrame, daily: DataFrame, runs: DataFrame, labor_days: DataFrame) -> DataFrame:
    """What each department still lacks before a month can be reported.

    Covers every month from a plant's first to its last workbook for all
    departments. A month is ready when it has workdays, each with output,
    runs and labor, and no runs on other days.
    """
    def seen(days: DataFrame, **marks: Column) -> DataFrame:
        flags = [marks.get(m, F.lit(False)).alias(m) for m in ("planned", "output", "run", "labor")]
        return days.select(*DAY, *flags)

    yes = F.lit(True)
    marks = (seen(workdays(daily), planned=yes, output=F.col("actual_qty").isNotNull())
             .unionAll(seen(runs, run=yes))
             .unionAll(seen(labor_days.withColumnRenamed("post_date", "work_date"), labor=yes))
             .groupBy(*DAY).agg(*[F.bool_or(m).alias(m) for m in ("planned", "output", "run", "labor")]))
    planned = F.col("planned")
    counts = marks.groupBy("plant", "dept", month_start(F.col("work_date")).alias("month")).agg(
        F.count_if(planned).alias("n_workdays"),
        F.count_if(planned & ~F.col("output")).alias("n_no_output"),
        F.count_if(planned & ~F.col("run")).alias("n_no_runs"),
        F.count_if(planned & ~F.col("labor")).alias("n_no_labor"),
        F.count_if(~planned & F.col("run")).alias("n_unplanned"))

    month = F.make_date("year", "month", F.lit(1))
    books = workbooks.select("plant", "dept", month.alias("month")).distinct().withColumn("has_workbook", yes)
    span = F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))
    months = (books.groupBy("plant").agg(span.alias("months"))
              .select("plant", F.explode("months").alias("month"))
              .withColumn("dept", F.explode(F.array(*map(F.lit, DEPARTMENTS)))))
    key, lacks = ["plant", "dept", "month"], ["n_no_output", "n_no_runs", "n_no_labor", "n_unplanned"]
    checked = months.join(books, key, "left").join(counts, key, "left").select(
        *key, F.coalesce("has_workbook", F.lit(False)).alias("has_workbook"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["n_workdays", *lacks]])
    return checked.withColumn("ready", (F.col("n_workdays") > 0) & (sum(F.col(c) for c in lacks) == 0))


def stated_minutes(text: Column) -> Column:
    """The times written in a text, in minutes; null if it has none.

    A time is a number followed by ``H`` or ``小時`` (hours), or by ``分`` or
    ``min`` (minutes), in any case or width. Several times add up.
    """
    wide = "".join(chr(c + 0xFEE0) for c in range(0x21, 0x7F))
    plain = F.translate(text, wide, "".join(map(chr, range(0x21, 0x7F))))

    def times(unit: str, minutes: int) -> Column:
        found = F.regexp_extract_all(plain, F.lit(rf"(?iU)((?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*(?:{unit})"), F.lit(1))
        return F.transform(found, lambda x: x.cast("double") * minutes)

    every = F.concat(times(r"h(?!\p{IsLatin})|小時", 60), times("分|min", 1))
    return F.when(F.size(every) > 0, F.aggregate(every, F.lit(0.0), lambda a, b: a + b))


def _sheet_reasons(reasons: DataFrame) -> DataFrame:
    """Minutes stated per SMT and EOL reason (null without a time)."""
    names = F.create_map(*[F.lit(x) for pair in REASON_LOSS.items() for x in pair])
    return reasons.select(*DAY, names[F.col("category")].alias("category"), stated_minutes(F.col("reason")).alias("minutes"))


def _block_reasons(workbooks: DataFrame, assy_rows: DataFrame) -> DataFrame:
    """Minutes per setup and repair note of ASSY blocks that hold a run."""
    body = label_blocks(current_assy_rows(workbooks, assy_rows)).filter(
        (F.col("i") != 0) & F.col("block_id").isNotNull() & F.col("work_date").isNotNull())
    notes = F.array(*[
        F.struct(F.lit(loss).alias("category"), F.col(f"{kind}_note").isNotNull().alias("noted"),
                 integer_text(F.col(f"{kind}_time")).try_cast("double").alias("minutes"))
        for kind, loss in (("setup", "setup"), ("repair", "down"))])
    blocks = (body.groupBy(*SHEET_KEY, "plant", "work_date", "block_id")
              .agg(F.min_by("actual_qty", "i").alias("qty"),
                   F.flatten(F.collect_list(F.filter(notes, lambda n: n["noted"]))).alias("notes")))
    return (blocks.filter(F.col("qty") != 0).select("plant", F.lit("ASSY").alias("dept"), "work_date",
                                                    F.explode("notes").alias("note"))
            .select(*DAY, "note.category", "note.minutes"))


def explained_losses(daily: DataFrame, reasons: DataFrame, workbooks: DataFrame, assy_rows: DataFrame) -> DataFrame:
    """Each workday's lost minutes on the summary sheet beside the minutes
    that its run sheets give reasons for, per kind of loss.

    ``reasons`` are the downtime reasons of SMT and EOL runs. What a
    department's sheets have no place for is null.
    """
    stated = (_sheet_reasons(reasons).unionAll(_block_reasons(workbooks, assy_rows))
              .groupBy(*DAY, "category")
              .agg(F.sum("minutes").alias("stated_min"), F.count_if(F.col("minutes").isNull()).alias("n_untimed")))
    lost = (single_workdays(daily)
            .select(*DAY, *[F.coalesce(F.col(source), F.lit(0.0)).alias(c) for c, source in LOSS_COLUMNS])
            .unpivot(DAY, LOSSES, "category", "summary_min"))
    can_state = F.lit(False)
    for dept, losses in STATED_LOSSES.items():
        can_state = can_state | ((F.col("dept") == dept) & F.col("category").isin(losses))
    return lost.join(stated, [*DAY, "category"], "left").select(
        *DAY, "category", "summary_min",
        F.when(can_state, F.coalesce("stated_min", F.lit(0.0))).alias("stated_min"),
        F.when(can_state, F.coalesce("n_untimed", F.lit(0))).alias("n_untimed"))
