"""Jobs that leave files behind: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from taktline.operators.versions import month_versions, take_in_uploads
from taktline.plans import jobs
from taktline.session import shared_dir
from taktline.sources.sinks import export_report
from taktline.sources.tables import Tables
from taktline.streaming.jobs import state_root


def run_month_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each department-month's runs, after storing those of
    uploads that are new since the last call."""
    t, root = Tables(spark, base), state_root(spark, "run_month_versions", base)
    take_in_uploads(spark, root, t.workbooks, t.run_rows, t.assy_rows)
    return month_versions(spark, root)


def export_runs(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write every cleaned run as CSV, one folder per department, month and
    order class, and return the rows written. Without ``folder`` they go to a
    new one in the shared folder."""
    rows = jobs.export_report(spark, base)
    export_report(rows, folder or f"{shared_dir(spark)}/exports/{uuid.uuid4().hex}")
    return rows
