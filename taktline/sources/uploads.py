"""Workbook uploads: which upload is current, which files a reader accepts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.dates import utc_date

MONTH_KEY = ["plant", "dept", "year", "month"]

# Reader format per lower-cased file extension.
READER_FORMATS = {"csv": "csv", "xlsx": "xlsx", "json": "json"}


def current_uploads(workbooks: DataFrame) -> DataFrame:
    """Per plant, department and reported month, the upload that supersedes
    the others: latest ``uploaded_at``, ties to the larger ``upload_id``.

    ``row_number() == 1`` lets Spark keep only the best row per key before
    the shuffle (a partial window-group limit), so a month uploaded many
    times costs no more than one row per input partition.
    """
    by_month = Window.partitionBy(*MONTH_KEY)
    latest = by_month.orderBy(F.col("uploaded_at").desc(), F.col("upload_id").desc())
    counts = workbooks.groupBy(*MONTH_KEY).agg(F.count(F.lit(1)).alias("n_uploads"))
    winners = (workbooks.select(*MONTH_KEY, "upload_id", "uploaded_at")
               .withColumn("_rank", F.row_number().over(latest))
               .filter("_rank = 1").drop("_rank"))
    return (winners.join(counts, MONTH_KEY)
            .select("plant", "dept", "year", "month", "upload_id", "uploaded_at",
                    "n_uploads"))


def current_upload_ids(workbooks: DataFrame, dept: str | None = None) -> DataFrame:
    """(upload_id, plant, dept, year, month) of the current uploads."""
    wb = workbooks if dept is None else workbooks.filter(F.col("dept") == dept)
    latest = Window.partitionBy(*MONTH_KEY).orderBy(
        F.col("uploaded_at").desc(), F.col("upload_id").desc())
    return (wb.select("upload_id", *MONTH_KEY, "uploaded_at")
            .withColumn("_rank", F.row_number().over(latest))
            .filter("_rank = 1").select("upload_id", *MONTH_KEY))


def file_extension(name: Column) -> Column:
    """The lower-cased text after a file name's last dot, or an empty text."""
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def upload_format_check(workbooks: DataFrame) -> DataFrame:
    """Reader format per upload from its file extension; unknown ones rejected."""
    ext = file_extension(F.col("file_name"))
    fmt = F.lit(None).cast("string")
    for key, value in READER_FORMATS.items():
        fmt = F.when(ext == key, F.lit(value)).otherwise(fmt)
    return (workbooks.select("upload_id", "file_name", ext.alias("ext"))
            .withColumn("format", fmt)
            .withColumn("accepted", F.col("format").isNotNull()))


def rejected_uploads(workbooks: DataFrame) -> DataFrame:
    """Uploads no reader accepts, listed with their file names."""
    return upload_format_check(workbooks).filter(~F.col("accepted"))


def late_upload_audit(workbooks: DataFrame, grace_days: int = 31) -> DataFrame:
    """Department-months whose current workbook arrived more than
    ``grace_days`` after the month's last day, counted in UTC dates."""
    cur = current_uploads(workbooks)
    month_end = F.last_day(F.make_date("year", "month", F.lit(1)))
    return (cur.select("plant", "dept", "year", "month", "upload_id", "uploaded_at",
                       F.datediff(utc_date(F.col("uploaded_at")), month_end)
                       .cast("int").alias("days_late"))
            .filter(F.col("days_late") > grace_days))
