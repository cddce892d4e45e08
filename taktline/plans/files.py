"""Jobs over received report files: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.operators.assy import clean_assy_runs
from taktline.operators.runs import clean_runs
from taktline.sources import report_files
from taktline.sources.tables import read_table

RUN_COLUMNS = ["file_id", "plant", "dept", "work_date", "row_id", "shift", "line", "work_order", "model", "start_time",
               "end_time", "actual_qty", "input_hours", "actual_uph", "efficiency", "line_off", "reasons", "setup_notes",
               "repair_notes", "staff_notes", "equipment_notes", "order_class", "below_target", "problem"]


def load_summary_files(spark: SparkSession, base: str) -> DataFrame:
    """The typed daily table of every received file, whatever its format."""
    return report_files.daily_summary_of_files(read_table(spark, base, "workbook_files"))


def load_day_sheet_files(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned production runs of all departments from received workbooks."""
    files = read_table(spark, base, "workbook_files")
    sheets = [report_files.day_sheet_rows(files, *depts).filter(F.col("problem").isNull() & F.col("work_date").isNotNull())
              for depts in (("SMT", "EOL"), ("ASSY",))]
    runs = clean_runs(sheets[0]).withColumnRenamed("row_no", "row_id")
    assembled = clean_assy_runs(sheets[1]).withColumnRenamed("block_id", "row_id")
    return (runs.unionByName(assembled, allowMissingColumns=True)
            .withColumnRenamed("upload_id", "file_id").select(*RUN_COLUMNS))


def rejected_report_files(spark: SparkSession, base: str) -> DataFrame:
    """Received files, sheets and summary rows that were left out, with the reason."""
    return report_files.rejected_report_files(read_table(spark, base, "workbook_files"))
