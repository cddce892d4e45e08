"""SMT and EOL day sheets -> cleaned production runs.

Each day sheet row is either a run or noise: the EOL sub-header row, blank
rows, repeated header rows, SMT formula rows and rows without output. The
kept rows get cleaned work orders, display clock text, parsed downtime
reasons, an order class and the below-target and problem flags. Everything
is a per-row expression after one join to the current uploads, so the job
is a single scan with no shuffle of the sheet rows (the small side of the
join is broadcast by adaptive execution when it is small enough).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.dates import sheet_date
from taktline.functions.reasons import display_reasons, has_reason, reason_entries
from taktline.functions.text import (adaptive_round, normalize_clock, order_class,
                                     work_order_text)
from taktline.profiles import FORMULA_LINE, LINE_HEADER, SHIFT_HEADER
from taktline.sources.uploads import current_upload_ids

RUN_COLUMNS = ["plant", "dept", "work_date", "upload_id", "row_no", "shift", "line",
               "work_order", "model", "start_time", "end_time", "actual_qty",
               "input_hours", "actual_uph", "efficiency", "reasons", "order_class",
               "below_target", "problem"]

ROUNDED = ("actual_qty", "input_hours", "actual_uph", "efficiency")

SHEET_DEPTS = ("SMT", "EOL")


def current_sheet_rows(workbooks: DataFrame, run_rows: DataFrame,
                       depts: tuple[str, ...] = SHEET_DEPTS) -> DataFrame:
    """Day-sheet rows of the current uploads of ``depts`` with plant, dept
    and ``work_date`` (the sheet's day in the workbook's month)."""
    return sheet_rows_of(current_upload_ids(workbooks).filter(F.col("dept").isin(*depts)), run_rows)


def sheet_rows_of(uploads: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Day-sheet rows of ``uploads`` (upload_id, plant, dept, year, month), dated."""
    return (run_rows.join(uploads, "upload_id")
            .withColumn("work_date", sheet_date(F.col("year"), F.col("month"), F.col("sheet"))))


def _by_dept(build) -> Column:
    """``build(dept)`` for the row's own department (SMT or EOL)."""
    return (F.when(F.col("dept") == "SMT", build("SMT"))
            .when(F.col("dept") == "EOL", build("EOL")))


def drop_reason(any_line_header: bool = False) -> Column:
    """Why a day-sheet row is not a run (first matching rule), or 'kept'.

    A repeated header row has the shift header with the department's line
    header; with ``any_line_header`` either department's line header counts
    (the row accounting reports such rows as headers wherever they occur).
    """
    shift, line, order = F.col("shift"), F.col("line"), F.col("work_order")
    smt, eol = F.col("dept") == "SMT", F.col("dept") == "EOL"
    blank = (shift.isNull() & line.isNull()) | (smt & line.isNull() & order.isNull())
    if any_line_header:
        line_header = line.isin(LINE_HEADER["SMT"], LINE_HEADER["EOL"])
    else:
        line_header = ((smt & line.eqNullSafe(LINE_HEADER["SMT"]))
                       | (eol & line.eqNullSafe(LINE_HEADER["EOL"])))
    header = shift.eqNullSafe(SHIFT_HEADER) & F.coalesce(line_header, F.lit(False))
    qty = F.col("actual_qty")
    return (F.when(eol & (F.col("row_no") == 0), F.lit("subheader"))
            .when(blank, F.lit("blank"))
            .when(header, F.lit("header"))
            .when(smt & line.eqNullSafe(FORMULA_LINE), F.lit("formula"))
            .when(qty.isNull() | (qty == 0), F.lit("no_output"))
            .otherwise(F.lit("kept")))


def clean_runs(rows: DataFrame) -> DataFrame:
    """Kept SMT/EOL day-sheet rows as cleaned runs, each by its department's
    rules, with the sheet's own reason and clock texts."""
    kept = rows.filter(drop_reason() == "kept").filter(F.col("work_date").isNotNull())
    text = F.col("reason_text")
    cleaned = kept.select(
        "plant", "dept", "work_date", "upload_id", "row_no", "shift", "line",
        _by_dept(lambda d: work_order_text(F.col("work_order"), d)).alias("work_order"),
        "model",
        normalize_clock(F.col("start_time")).alias("start_time"),
        normalize_clock(F.col("end_time")).alias("end_time"),
        F.col("start_time").alias("start_clock"), F.col("end_time").alias("end_clock"),
        *[adaptive_round(F.col(c)).alias(c) for c in ROUNDED],
        _by_dept(lambda d: display_reasons(text, d)).alias("reasons"),
        _by_dept(lambda d: has_reason(text, d)).alias("problem"),
        "reason_text")
    return cleaned.select(
        *RUN_COLUMNS[:15], "reasons",
        order_class(F.col("work_order")).alias("order_class"),
        (F.col("efficiency") < 1).alias("below_target"), "problem", "reason_text",
        "start_clock", "end_clock")


def load_runs(workbooks: DataFrame, run_rows: DataFrame, dept: str) -> DataFrame:
    """Cleaned SMT or EOL runs of the current uploads."""
    rows = current_sheet_rows(workbooks, run_rows, (dept,))
    return clean_runs(rows).select(*RUN_COLUMNS)


def smt_eol_runs(workbooks: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Cleaned SMT and EOL runs together, in one pass over the sheet rows."""
    return clean_runs(current_sheet_rows(workbooks, run_rows)).select(*RUN_COLUMNS)


def run_row_quality(workbooks: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Row counts per current SMT/EOL upload and fate: kept or why dropped."""
    rows = current_sheet_rows(workbooks, run_rows)
    fate = drop_reason(any_line_header=True)
    reason = F.when((fate == "kept") & F.col("work_date").isNull(),
                    F.lit("invalid_date")).otherwise(fate)
    return (rows.select("upload_id", "plant", "dept", reason.alias("reason"))
            .groupBy("upload_id", "plant", "dept", "reason")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def downtime_reasons(workbooks: DataFrame, run_rows: DataFrame) -> DataFrame:
    """One row per cleaned SMT/EOL run and reason heading carrying text
    (full reading: up to the next heading, line breaks as spaces)."""
    runs = clean_runs(current_sheet_rows(workbooks, run_rows))
    entries = _by_dept(lambda d: reason_entries(F.col("reason_text"), d))
    return (runs.select("plant", "dept", "work_date", "upload_id", "row_no",
                        F.explode(entries).alias("r"))
            .select("plant", "dept", "work_date", "upload_id", "row_no",
                    "r.category", "r.reason"))


def below_target_runs(workbooks: DataFrame, run_rows: DataFrame) -> DataFrame:
    """SMT/EOL runs whose displayed (rounded) efficiency is below 1."""
    return (smt_eol_runs(workbooks, run_rows).filter(F.col("below_target"))
            .select("plant", "dept", "work_date", "upload_id", "row_no", "line",
                    "work_order", "efficiency"))
