"""Saved labor-report pages -> typed labor rows.

A page is one saved response of the labor-report site: a day page lists
standard and actual man-hours per work center and order type for one
department-day; an order page lists the work-order postings of one work
center-day. Pages are parsed with Spark's regular-expression built-ins, so
extraction runs inside whole-stage code generation with no Python workers:

* first ``<table>`` only; headers are all ``<th>`` texts;
* every ``<tr>`` holding a ``<td>`` is a row;
* cell text loses its tags, is trimmed and loses CR/LF;
* each page's last row (the total) and last column (a link or memo) are
  dropped.

Of the pages fetched for one query (kind, plant, department, center, date)
only the latest usable one counts: status 200 with a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.text import strip_text

QUERY_KEY = ["kind", "plant", "query_dept", "query_center", "query_date"]

HOURS = "decimal(18,4)"

_TABLE = r"(?is)<table\b[^>]*>(.*?)(?:</table>|\z)"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_HEADER = r"(?is)<th\b[^>]*>(.*?)</th>"
_CELL = r"(?is)<td\b[^>]*>(.*?)</td>"

# Character references the report site emits, decoded after tag removal.
_ENTITIES = (("&nbsp;", "\xa0"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
             ("&#39;", "'"), ("&amp;", "&"))


def _cell_text(raw: Column) -> Column:
    text = F.regexp_replace(raw, r"<[^>]*>", "")
    for entity, char in _ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.regexp_replace(strip_text(text), r"[\r\n]", "")


def is_usable(pages: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("html").contains("<table")


def latest_usable_pages(pages: DataFrame) -> DataFrame:
    """The latest usable page of every query (ties to the larger page_id),
    parsed. Pages are parsed where they are read, so the choice shuffles cell
    texts instead of HTML."""
    latest = Window.partitionBy(*QUERY_KEY).orderBy(
        F.col("fetched_at").desc(), F.col("page_id").desc())
    return (parsed_pages(pages.filter(is_usable(pages)))
            .withColumn("_rank", F.row_number().over(latest))
            .filter("_rank = 1").drop("_rank"))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with their table's ``headers`` and ``rows`` (arrays of cell
    texts) in place of ``html``."""
    table = F.regexp_extract(F.col("html"), _TABLE, 1)
    headers = F.transform(F.regexp_extract_all(table, F.lit(_HEADER), F.lit(1)), _cell_text)
    rows = F.filter(
        F.transform(F.regexp_extract_all(table, F.lit(_ROW), F.lit(1)),
                    lambda r: F.transform(F.regexp_extract_all(r, F.lit(_CELL), F.lit(1)),
                                          _cell_text)),
        lambda cells: F.size(cells) > 0)
    carried = [c for c in pages.columns if c != "html"]
    return pages.select(*carried, headers.alias("headers"), rows.alias("rows"))


def page_rows(pages: DataFrame) -> DataFrame:
    """One row per kept table row of parsed pages: page metadata, ``headers``
    and ``cells`` (both without the last column) and the row's position
    ``row_no``."""
    carried = [c for c in pages.columns if c not in ("headers", "rows")]
    without_total = F.when(F.size("rows") > 0,
                           F.slice("rows", 1, F.size("rows") - 1)).otherwise(F.col("rows"))
    exploded = pages.select(
        *carried,
        F.when(F.size("headers") > 0, F.slice("headers", 1, F.size("headers") - 1))
        .otherwise(F.col("headers")).alias("headers"),
        F.posexplode(without_total).alias("row_no", "cells"))
    return exploded.withColumn(
        "cells", F.when(F.size("cells") > 0, F.slice("cells", 1, F.size("cells") - 1))
        .otherwise(F.col("cells")))


def _field(name: str) -> Column:
    return F.try_element_at(F.col("cells"), F.nullif(F.array_position(F.col("headers"), F.lit(name)).cast("int"), F.lit(0)))


def _strict_hours(text: Column) -> Column:
    """Man-hours that must parse: a bad value stops the job naming the page."""
    value = text.try_cast(HOURS)
    return F.when(value.isNull(), F.raise_error(F.concat(
        F.lit("unparsable man-hours "), F.coalesce(text, F.lit("<missing>")),
        F.lit(" on labor page "), F.col("page_id").cast("string")))).otherwise(value).cast(HOURS)


def labor_day_rows(pages: DataFrame) -> DataFrame:
    """Typed day-level labor rows of each query's latest usable page."""
    return day_rows_of(latest_usable_pages(pages.filter(F.col("kind") == "day")))


def day_rows_of(pages: DataFrame, *keep: str) -> DataFrame:
    """Typed day-level rows of the given (already chosen) day pages; ``keep``
    names extra page columns to carry along."""
    rows = page_rows(pages)
    return (rows.withColumn("_post_text", _field("PostDate"))
            .select(
                *keep, "plant", F.col("query_dept").alias("dept"),
                F.expr("try_to_date(_post_text, 'yyyyMMdd')").alias("post_date"),
                strip_text(_field("WorkCenter")).alias("work_center"),
                _field("WorkOrderType").alias("order_type"),
                _strict_hours(_field("StdManHour")).alias("std_hours"),
                _strict_hours(_field("ActManHour")).alias("act_hours"),
                "page_id"))


def labor_order_rows(pages: DataFrame) -> DataFrame:
    """Typed work-order postings of each query's latest usable page."""
    return order_rows_of(latest_usable_pages(pages.filter(F.col("kind") == "order")))


def order_rows_of(pages: DataFrame, *keep: str) -> DataFrame:
    """Typed work-order rows of the given (already chosen) order pages."""
    rows = page_rows(pages)
    return (rows.withColumn("_post_text", _field("PostDate"))
            .select(
                *keep, "plant", F.col("query_dept").alias("dept"),
                strip_text(F.col("query_center")).alias("work_center"),
                F.expr("try_to_date(_post_text, 'yyyyMMdd')").alias("post_date"),
                _field("WorkOrder").alias("work_order"),
                _field("ItemNo").alias("item_no"),
                _field("OpSeq").try_cast("int").alias("op_seq"),
                _field("StdManHour").try_cast(HOURS).alias("std_hours"),
                _field("ActManHour").try_cast(HOURS).alias("act_hours"),
                "page_id"))


def skipped_pages(pages: DataFrame) -> DataFrame:
    """Pages that yield no rows, with the reason: failed, non-200, no table."""
    reason = (F.when(F.col("status").isNull(), F.lit("failed"))
              .when(F.col("status") != 200, F.lit("http_error"))
              .when(~F.coalesce(F.col("html").contains("<table"), F.lit(False)),
                    F.lit("no_table")))
    return (pages.select("page_id", "kind", "plant", "query_dept", "query_center",
                         "query_date", "status", "fetched_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def page_fetch_health(pages: DataFrame) -> DataFrame:
    """Saved pages per plant, kind and month by outcome."""
    ok = (F.col("status") == 200) & F.col("html").contains("<table")
    is200 = F.coalesce(F.col("status") == 200, F.lit(False))
    per_query = (pages
                 .select("plant", "kind", F.trunc("query_date", "month").alias("month"),
                         "query_dept", "query_center", "query_date",
                         F.coalesce(ok, F.lit(False)).cast("int").alias("ok"),
                         (is200 & ~F.coalesce(F.col("html").contains("<table"), F.lit(False)))
                         .cast("int").alias("no_table"),
                         (~is200).cast("int").alias("failed"))
                 .groupBy("plant", "kind", "month", "query_dept", "query_center", "query_date")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("ok").alias("ok"),
                      F.sum("no_table").alias("no_table"), F.sum("failed").alias("failed")))
    return (per_query.groupBy("plant", "kind", "month")
            .agg(F.sum("n").cast("long").alias("n_pages"),
                 F.sum("ok").cast("long").alias("n_ok"),
                 F.sum("no_table").cast("long").alias("n_no_table"),
                 F.sum("failed").cast("long").alias("n_failed"),
                 F.count(F.lit(1)).alias("n_queries"),
                 F.count(F.when(F.col("n") > 1, 1)).alias("n_refetched")))
