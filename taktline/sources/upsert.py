"""Keyed upsert into a partitioned Parquet table.

Used by the streaming jobs' micro-batch sinks. Each key (a query, a
department-month, an aggregate group) carries a version; a batch replaces a
key's rows only when its version is newer than the stored one. Only the
partitions the batch touches are read and rewritten, and the partition
columns must be a function of the key so a key never spans partitions.

Replaying a batch produces the same table, which is what makes the stream
jobs safe to restart after a failure between sink write and commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from taktline.session import shared_dir
from taktline.sources.sinks import write_partitioned


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_upserted(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a table kept by ``upsert_by_key``; None before its first write."""
    table = read_if_exists(spark, path)
    return None if table is None else table.filter("_held").drop("_held")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point SparkContext checkpoints at the shared folder when unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


def upsert_by_key(spark: SparkSession, path: str, keys: DataFrame, rows: DataFrame,
                  key: str, version: str, partition_cols: list[str]) -> None:
    """Replace the rows of every key in ``keys`` whose ``version`` is newer.

    ``keys`` holds one row per key with ``version`` and the partition
    columns; ``rows`` holds the new rows of those keys (with ``key``,
    ``version`` and the partition columns). A key whose new version has no
    rows leaves one marker row, which ``read_upserted`` hides: it keeps the
    version, and its partition is rewritten even when nothing else is left.
    """
    shared = [version, *partition_cols]
    rows = (keys.select(key, *shared)
            .join(rows.drop(*shared).withColumn("_held", F.lit(True)), key, "left")
            .withColumn("_held", F.coalesce("_held", F.lit(False))))
    current = read_if_exists(spark, path)
    if current is None:
        write_partitioned(rows, path, partition_cols)
        return
    touched = keys.select(*partition_cols).distinct()
    stored = current.join(touched, partition_cols, "left_semi")
    stored_versions = stored.groupBy(key).agg(F.max(version).alias("_stored"))
    winners = (keys.join(stored_versions, key, "left")
               .filter(F.col("_stored").isNull() | (F.col(version) > F.col("_stored")))
               .select(key))
    merged = (stored.join(winners, key, "left_anti")
              .unionByName(rows.join(winners, key, "left_semi").select(*stored.columns)))
    # The rewrite reads the partitions it replaces: materialise the merged
    # rows in the shared checkpoint folder first so the write no longer
    # depends on the files being overwritten.
    ensure_checkpoint_dir(spark)
    write_partitioned(merged.checkpoint(eager=True), path, partition_cols)
