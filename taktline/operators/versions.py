"""Every version of each department-month's cleaned runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taktline.operators import assy, runs
from taktline.sources.loads import append_load, read_loads
from taktline.sources.uploads import MONTH_KEY

_STORED = "upload_id long, plant string, dept string, year int, month int, uploaded_at timestamp, n_runs long, actual_qty double"


def take_in_uploads(spark: SparkSession, root: str, workbooks: DataFrame, run_rows: DataFrame, assy_rows: DataFrame) -> None:
    """Store the cleaned runs of the uploads that ``root`` does not hold yet."""
    held = read_loads(spark, root, "versions")
    new = workbooks if held is None else workbooks.join(held, "upload_id", "left_anti")
    if new.isEmpty():
        return
    named = new.select("upload_id", *MONTH_KEY)
    smt_eol = runs.clean_runs(runs.sheet_rows_of(named.filter(F.col("dept").isin(*runs.SHEET_DEPTS)), run_rows))
    assembled = assy.clean_assy_runs(assy.sheet_rows_of(named.filter("dept = 'ASSY'"), assy_rows))
    cleaned = (smt_eol.select(*runs.RUN_COLUMNS)
               .unionByName(assembled.select(*assy.ASSY_COLUMNS), allowMissingColumns=True)
               .withColumns({"year": F.year("work_date"), "month": F.month("work_date")}))
    sums = cleaned.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_runs"), F.sum("actual_qty").alias("actual_qty"))
    versions = new.select("upload_id", *MONTH_KEY, "uploaded_at").join(sums, "upload_id", "left").fillna(
        {"n_runs": 0, "actual_qty": 0.0})
    append_load(spark, root, {"runs": (cleaned, ["dept", "year", "month"]), "versions": (versions, [])})


def month_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each stored version of a department-month, numbered by upload time, and
    from when to when it was the valid one."""
    held = read_loads(spark, root, "versions")
    held = spark.createDataFrame([], _STORED) if held is None else held
    in_order = Window.partitionBy(*MONTH_KEY).orderBy("uploaded_at", "upload_id")
    return held.select(*MONTH_KEY, F.row_number().over(in_order).alias("version"), "upload_id",
                       F.col("uploaded_at").alias("valid_from"), F.lead("uploaded_at").over(in_order).alias("valid_to"),
                       "n_runs", "actual_qty")


def runs_valid_at(spark: SparkSession, root: str, instant: object) -> DataFrame | None:
    """All cleaned runs as reports showed them at ``instant``; None where no runs are stored."""
    at = F.lit(instant).cast("timestamp")
    valid = month_versions(spark, root).filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    held = read_loads(spark, root, "runs")
    return None if held is None else held.drop("load", "number").join(valid, "upload_id", "left_semi")
