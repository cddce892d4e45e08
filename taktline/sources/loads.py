"""Tables that change as a whole, load by load.

A load first writes its rows into folders of its own and then one small file
that names it. Readers look only at named loads, so a load that stops half way
changes nothing, and earlier ones stay readable. One load runs at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taktline.sources.upsert import read_if_exists

_LOADS = "load string, number long, whole boolean, schemas map<string,string>"


def _loads(spark: SparkSession, root: str) -> DataFrame:
    named = read_if_exists(spark, f"{root}/loads")
    return spark.createDataFrame([], _LOADS) if named is None else named


def append_load(spark: SparkSession, root: str, tables: dict[str, tuple[DataFrame, list[str]]], whole: bool = False) -> None:
    """Add ``tables`` (rows and partition columns by name) as one load; with
    ``whole`` it stands for everything loaded before."""
    load = uuid.uuid4().hex
    for name, (rows, by) in tables.items():
        writer = (rows.hint("rebalance", *by) if by else rows).write.partitionBy(*by)
        writer.parquet(f"{root}/{name}/load={load}")
    number = (_loads(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    schemas = {name: rows.schema.json() for name, (rows, _) in tables.items()}
    spark.createDataFrame([(load, number, whole, schemas)], _LOADS).coalesce(1).write.mode("append").parquet(f"{root}/loads")


def read_loads(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table's rows of all loads since the last whole one, with each load's
    name and number; None before the first load."""
    loads = sorted(_loads(spark, root).collect(), key=lambda r: r.number)  # one small row per load
    since = max((r.number for r in loads if r.whole), default=0)
    kept = [r for r in loads if r.number >= since]
    if not kept:
        return None
    schema = StructType.fromJson(json.loads(kept[-1].schemas[name])).add("load", "string")
    rows = spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(
        *(f"{root}/{name}/load={r.load}" for r in kept))
    numbers = spark.createDataFrame([(r.load, r.number) for r in kept], "load string, number long")
    return rows.join(numbers, "load")


def replace_months(rows: DataFrame, path: str, by: list[str], months: DataFrame | None = None) -> None:
    """Replace the months that ``months`` names by the columns ``by``, those
    without rows included, or without ``months`` the whole table."""
    named = (rows if months is None else months).select(*by).distinct()
    append_load(rows.sparkSession, path, {"rows": (rows, by), "months": (named, [])}, whole=months is None)


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """The present rows of a table written by ``replace_months``."""
    months, rows = read_loads(spark, path, "months"), read_loads(spark, path, "rows")
    by = [c for c in months.columns if c not in ("load", "number")]
    latest = months.groupBy(*by).agg(F.max("number").alias("number"))
    return rows.join(latest, [*by, "number"], "left_semi").drop("load", "number")
