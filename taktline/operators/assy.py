"""ASSY day sheets: six-row blocks -> one run per block.

An assembly sheet records each run in a block of six rows: the head row
holds the run (its shift is set) and the following rows hold notes as
(note, minutes) pairs for setup, repair, staff and equipment. Repeated
header rows are removed first; the remaining rows are numbered
``i = 0, 1, …`` in sheet order. A row with a shift starts block
``i // 6 + 1``; rows without a shift belong to the latest block above them;
row ``i = 0`` is the sheet's sub-header and is dropped.

The numbering and block labelling are one window partitioned by sheet
(a sheet is bounded by the workbook format); the per-block aggregation
groups by (sheet, block), which the window's partitioning already
satisfies, so the job shuffles the sheet rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.text import (adaptive_round, integer_text, normalize_clock, order_class,
                                     work_order_text)
from taktline.operators.runs import sheet_rows_of
from taktline.profiles import LINE_HEADER, SHIFT_HEADER
from taktline.sources.uploads import current_upload_ids

SHEET_KEY = ["upload_id", "sheet"]
NOTE_KINDS = ("setup", "repair", "staff", "equipment")
RUN_FIELDS = ("shift", "line", "work_order", "model", "start_time", "end_time",
              "actual_qty", "input_hours", "actual_uph", "line_off")

ASSY_COLUMNS = ["plant", "dept", "work_date", "upload_id", "block_id", "shift", "line",
                "work_order", "model", "start_time", "end_time", "actual_qty",
                "input_hours", "actual_uph", "line_off", "setup_notes", "repair_notes",
                "staff_notes", "equipment_notes", "order_class", "problem"]


def current_assy_rows(workbooks: DataFrame, assy_rows: DataFrame) -> DataFrame:
    return sheet_rows_of(current_upload_ids(workbooks, "ASSY"), assy_rows)


def label_blocks(rows: DataFrame) -> DataFrame:
    """Adds the position ``i`` (after header rows are removed) and the
    ``block_id`` of each row (null before the first head row)."""
    header = (F.col("shift").eqNullSafe(SHIFT_HEADER)
              & F.col("line").eqNullSafe(LINE_HEADER["ASSY"]))
    in_order = Window.partitionBy(*SHEET_KEY).orderBy("row_no")
    numbered = rows.filter(~header).withColumn("i", F.row_number().over(in_order) - 1)
    head_block = F.when(F.col("shift").isNotNull(), F.floor(F.col("i") / 6).cast("int") + 1)
    carried = F.last(head_block, ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return numbered.withColumn("block_id", carried)


def _pair(kind: str):
    note, minutes = F.col(f"{kind}_note"), F.col(f"{kind}_time")
    return F.when(note.isNotNull() & minutes.isNotNull(),
                  F.concat(note, F.lit(" : "), integer_text(minutes)))


def collapse_blocks(labelled: DataFrame) -> DataFrame:
    """One row per block: the first row's run fields (``head``) and each
    note kind's ``note : minutes`` pairs joined by ', ' in row order."""
    body = labelled.filter((F.col("i") != 0) & F.col("block_id").isNotNull())
    pairs = body.select(
        *SHEET_KEY, "plant", "year", "month", "work_date", "block_id", "i",
        F.struct(*RUN_FIELDS).alias("fields"),
        *[_pair(k).alias(k) for k in NOTE_KINDS])

    def joined(kind: str):
        ordered = F.array_sort(F.collect_list(F.when(
            F.col(kind).isNotNull(), F.struct(F.col("i"), F.col(kind).alias("v")))))
        return F.array_join(F.transform(ordered, lambda s: s["v"]), ", ").alias(f"{kind}_notes")

    return (pairs.groupBy(*SHEET_KEY, "plant", "year", "month", "work_date", "block_id")
            .agg(F.min_by("fields", "i").alias("head"), *[joined(k) for k in NOTE_KINDS]))


def assy_block_notes(workbooks: DataFrame, assy_rows: DataFrame) -> DataFrame:
    """Collapsed notes of every block, whether or not its run has output."""
    blocks = collapse_blocks(label_blocks(current_assy_rows(workbooks, assy_rows)))
    return blocks.filter(F.col("work_date").isNotNull()).select(
        "plant", "work_date", "upload_id", "block_id",
        *[f"{k}_notes" for k in NOTE_KINDS])


def load_runs_assy(workbooks: DataFrame, assy_rows: DataFrame) -> DataFrame:
    """Cleaned ASSY runs of the current uploads."""
    return clean_assy_runs(current_assy_rows(workbooks, assy_rows)).select(*ASSY_COLUMNS)


def clean_assy_runs(rows: DataFrame) -> DataFrame:
    """Dated sheet rows as cleaned runs, one per block whose output is neither
    null nor 0, with the sheet's own clock texts."""
    blocks = collapse_blocks(label_blocks(rows))
    qty = F.col("head.actual_qty")
    kept = blocks.filter(qty.isNotNull() & (qty != 0) & F.col("work_date").isNotNull())
    order = work_order_text(F.col("head.work_order"), "ASSY")
    problem = (F.col("setup_notes") != "") | (F.col("repair_notes") != "")
    return kept.select(
        "plant", F.lit("ASSY").alias("dept"), "work_date", "upload_id", "block_id",
        "head.shift", "head.line", order.alias("work_order"), "head.model",
        normalize_clock(F.col("head.start_time")).alias("start_time"),
        normalize_clock(F.col("head.end_time")).alias("end_time"),
        *[adaptive_round(F.col(f"head.{c}")).alias(c)
          for c in ("actual_qty", "input_hours", "actual_uph", "line_off")],
        *[f"{k}_notes" for k in NOTE_KINDS],
        order_class(order).alias("order_class"), problem.alias("problem"),
        F.col("head.start_time").alias("start_clock"), F.col("head.end_time").alias("end_clock"))


def assy_layout_check(workbooks: DataFrame, assy_rows: DataFrame) -> DataFrame:
    """Head rows (shift set) not at a block start (i % 6 != 1); ``merged``
    when another head row falls in the same six-row bucket."""
    labelled = label_blocks(current_assy_rows(workbooks, assy_rows))
    heads = labelled.filter(F.col("shift").isNotNull()).withColumn(
        "_bucket", F.floor(F.col("i") / 6))
    per_bucket = Window.partitionBy(*SHEET_KEY, "_bucket")
    return (heads.withColumn("_n", F.count(F.lit(1)).over(per_bucket))
            .filter(F.col("i") % 6 != 1)
            .select("upload_id", "sheet", "row_no", F.col("i").cast("int").alias("i"),
                    (F.col("_n") > 1).alias("merged")))


def assy_note_minutes(workbooks: DataFrame, assy_rows: DataFrame) -> DataFrame:
    """Minutes recorded in ASSY block notes, per plant, day, line and note
    kind (setup, repair, staff, equipment): the sum of the minutes of notes
    that have both a note and numeric minutes, and how many such notes.

    The line is the block head's; the per-block sums come out of the same
    sheet-partitioned aggregation as the collapsed notes.
    """
    labelled = label_blocks(current_assy_rows(workbooks, assy_rows))
    body = labelled.filter((F.col("i") != 0) & F.col("block_id").isNotNull()
                           & F.col("work_date").isNotNull())

    def minutes(kind: str):
        note, value = F.col(f"{kind}_note"), integer_text(F.col(f"{kind}_time")).try_cast("double")
        return F.when(note.isNotNull() & value.isNotNull(), value)

    per_block = (body.select(*SHEET_KEY, "plant", "work_date", "block_id", "i", "line",
                             *[minutes(k).alias(k) for k in NOTE_KINDS])
                 .groupBy(*SHEET_KEY, "plant", "work_date", "block_id")
                 .agg(F.min_by("line", "i").alias("line"),
                      *[F.sum(k).alias(k) for k in NOTE_KINDS],
                      *[F.count(k).alias(f"n_{k}") for k in NOTE_KINDS]))
    stacked = per_block.select(
        "plant", "work_date", "line",
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("minutes"),
                                     F.col(f"n_{k}").alias("n_notes")) for k in NOTE_KINDS]))
        .alias("k"))
    return (stacked.groupBy("plant", "work_date", "line", F.col("k.kind").alias("kind"))
            .agg(F.coalesce(F.sum("k.minutes"), F.lit(0.0)).alias("minutes"),
                 F.sum("k.n_notes").alias("n_notes"))
            .filter(F.col("n_notes") > 0))
