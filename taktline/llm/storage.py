"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from taktline.sources.upsert import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed now and read from the shared checkpoint folder after,
    so later steps neither repeat its work nor depend on any executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
