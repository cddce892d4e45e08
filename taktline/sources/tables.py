"""Raw input tables and their declared schemas.

Each raw table is stored as Parquet under one folder (``<base>/<name>.parquet``).
Reads declare the columns the jobs rely on and fail naming the table and the
missing columns instead of failing later on an unresolved name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MEASURES = ("target_uph planned_hours target_qty actual_qty efficiency run_hours "
             "setup_min down_min process_hold_min material_hold_min loaned_min "
             "idle_min line_off inspect_scrap_qty defect_qty scrap_qty defect_rate "
             "first_pass_yield").split()

SUMMARY_MEASURES = tuple(_MEASURES)


def _fields(spec: str) -> list[T.StructField]:
    types = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
             "double": T.DoubleType(), "timestamp": T.TimestampType(), "date": T.DateType(),
             "binary": T.BinaryType()}
    out = []
    for part in spec.split(","):
        name, typ = part.split()
        out.append(T.StructField(name, types[typ], True))
    return out


SCHEMAS: dict[str, T.StructType] = {
    "workbooks": T.StructType(_fields(
        "upload_id bigint, plant string, dept string, year int, month int, "
        "file_name string, uploaded_at timestamp, uploaded_by string")),
    "summary_rows": T.StructType(_fields(
        "upload_id bigint, row_no int, day double, "
        + ", ".join(f"{m} double" for m in _MEASURES))),
    "run_rows": T.StructType(_fields(
        "upload_id bigint, sheet int, row_no int, shift string, line string, "
        "work_order string, model string, start_time string, end_time string, "
        "actual_qty double, input_hours double, actual_uph double, efficiency double, "
        "reason_text string, remark string, achieve_pct double")),
    "assy_rows": T.StructType(_fields(
        "upload_id bigint, sheet int, row_no int, shift string, line string, "
        "work_order string, model string, start_time string, end_time string, "
        "actual_qty double, input_hours double, actual_uph double, line_off double, "
        "setup_note string, setup_time string, repair_note string, repair_time string, "
        "staff_note string, staff_time string, equipment_note string, equipment_time string")),
    "labor_pages": T.StructType(_fields(
        "page_id bigint, kind string, plant string, query_dept string, "
        "query_center string, query_date date, status double, fetched_at timestamp, "
        "html string")),
    "station_runs": T.StructType(_fields(
        "run_id bigint, plant string, station string, machine string, work_center string, "
        "work_order string, product_no string, product_name string, run_date date, "
        "start_time string, end_time string, target_qty double, output_qty double, "
        "aoi_output double, spi_output double, std_output double")),
    "machine_states": T.StructType(_fields(
        "event_id bigint, plant string, station string, machine string, state string, "
        "work_order string, start_ts timestamp, duration_min double, arrival_ts timestamp")),
    "shift_calendar": T.StructType(_fields(
        "shift_id bigint, plant string, dept string, shift string, start_ts timestamp, "
        "end_ts timestamp, handover_min double")),
    "workbook_files": T.StructType(_fields(
        "file_id bigint, plant string, dept string, year int, month int, file_name string, "
        "received_at timestamp, content binary")),
}


class MissingColumnsError(ValueError):
    """A raw table lacks columns the jobs need."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of ``name``, casting types.

    Extra columns are dropped (and never read from Parquet); a missing
    declared column raises naming the table and the columns. A NaN measure
    (a spreadsheet's empty numeric cell) becomes null.
    """
    schema = SCHEMAS[name]
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingColumnsError(f"table {name!r} lacks columns {missing}")

    def column(field: T.StructField):
        value = df[field.name].cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            value = F.nanvl(value, F.lit(None).cast("double"))
        return value.alias(field.name)

    return df.select([column(f) for f in schema.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``base`` with its declared schema."""
    return conform(spark.read.parquet(table_path(base, name)), name)


class Tables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
