"""Writers of the derived tables.

Tables are Parquet folders partitioned so a reload touches only what it
replaces: with dynamic partition overwrite, writing one department-month
rewrites that partition and leaves every other one as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet",
                      whole: bool = False, **options) -> None:
    """Replace the partitions of ``path`` that ``df`` holds rows for, or with
    ``whole`` the whole table, so that none is left that ``df`` has no rows for.

    Rows are rebalanced by the partition columns first: each task writes
    few files per partition, and adaptive execution splits a partition that
    holds a large share of the rows over several tasks instead of one.
    """
    (df.hint("rebalance", *by)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if whole else "dynamic")
     .options(**options)
     .partitionBy(*by)
     .format(fmt)
     .save(path))


def with_year_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def write_daily_table(daily: DataFrame, path: str, whole: bool = False) -> None:
    """Daily summary table, one folder per department, year and month.

    Write the months that were reloaded (all plants of a department-month
    together); other months stay untouched."""
    write_partitioned(with_year_month(daily, "work_date"), path, ["dept", "year", "month"], whole=whole)


def write_runs_table(runs: DataFrame, path: str, whole: bool = False) -> None:
    """Cleaned runs, partitioned like the daily table."""
    write_partitioned(with_year_month(runs, "work_date"), path, ["dept", "year", "month"], whole=whole)


def write_current_uploads(current: DataFrame, path: str, whole: bool = False) -> None:
    """Resolved uploads, one folder per department, year and month."""
    write_partitioned(current, path, ["dept", "year", "month"], whole=whole)


def write_labor_table(rows: DataFrame, path: str, whole: bool = False) -> None:
    """Labor rows partitioned by department and posting month."""
    write_partitioned(rows.withColumn("month", F.trunc("post_date", "month")), path,
                      ["dept", "month"], whole=whole)


def write_reasons_table(reasons: DataFrame, path: str, whole: bool = False) -> None:
    write_partitioned(reasons.withColumn("month", F.trunc("work_date", "month")), path,
                      ["dept", "month"], whole=whole)


def export_report(rows: DataFrame, path: str) -> None:
    """CSV with a header row, one folder per department, month and order
    class; every row is exported."""
    write_partitioned(rows, path, ["dept", "month", "order_class"], fmt="csv", header="true",
                      ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
