"""Session construction and shared-folder lookup."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, UTC rendering of instants,
# adaptive execution (runtime broadcast of small sides, skew splitting and
# partition coalescing).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "taktline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults layered under ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir``. A session that runs in one local
    process gets a scratch folder when the setting is absent; on a cluster,
    jobs that cut lineage or keep stream state refuse to run without it,
    since executors cannot see each other's local folders.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
        if value:
            # SparkContext checkpoints go to <dir>/<random id>; the shared
            # folder is <dir>'s parent when it was set as <folder>/rdd.
            value = os.path.dirname(os.path.dirname(value.rstrip("/")))
    if not value and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        value = tempfile.mkdtemp(prefix="taktline-")
        spark.sparkContext.setCheckpointDir(os.path.join(value, "rdd"))
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running stateful or checkpointed jobs")
    return value.rstrip("/")
