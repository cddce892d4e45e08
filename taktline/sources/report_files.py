"""Received report files -> summary rows and day-sheet rows.

The extension tells the format. Workbooks are decoded by ``spreadsheets``; the
summary tables of CSV and JSON files are taken apart by column expressions.
All formats give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.dates import sheet_date
from taktline.profiles import (DAY_HEADER_ROW, DAY_HEADERS, DEPARTMENTS, SUMMARY_HEADER_ROW, SUMMARY_HEADERS,
                               SUMMARY_SHEET)
from taktline.sources.spreadsheets import Layout, sheet_rows
from taktline.sources.tables import SUMMARY_MEASURES
from taktline.sources.uploads import READER_FORMATS, file_extension

FILE_COLUMNS = ["file_id", "file_name", "plant", "dept", "year", "month"]
SUMMARY_LAYOUTS = {d: Layout(SUMMARY_SHEET[d], SUMMARY_HEADER_ROW, {(f,): h for f, h in SUMMARY_HEADERS[d].items()})
                   for d in DEPARTMENTS}
# The place of an ASSY row among all rows tells its block, so blank ones count.
DAY_LAYOUTS = {d: Layout("[1-9]|[12][0-9]|3[01]", DAY_HEADER_ROW[d], DAY_HEADERS[d], blank_rows=d == "ASSY")
               for d in DEPARTMENTS}

# One CSV record, quoted line breaks included, and one of its fields.
_RECORD = r'(?:"(?:[^"]|"")*+"|[^"\r\n])++'
_FIELD = r',("(?:[^"]|"")*+"|[^,]*+)'


def _of_format(files: DataFrame, name: str) -> DataFrame:
    return files.filter(file_extension(F.col("file_name")) == name)


def _header(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)[\s\x{FEFF}]+", "")


def _literal_map(entries: dict[str, object]) -> Column:
    return F.create_map(*(c for key, value in entries.items() for c in (
        F.lit(key), F.array(*map(F.lit, value)) if isinstance(value, list) else F.lit(value))))


def _checked(tables: DataFrame, other: Column) -> DataFrame:
    """``tables`` with the field of each header and why a file's table cannot
    be used, which is null if it can: ``other`` or a header that is missing."""
    needed = F.try_element_at(_literal_map({d: list(h.values()) for d, h in SUMMARY_HEADERS.items()}), F.col("dept"))
    field = _literal_map({h: f for headers in SUMMARY_HEADERS.values() for f, h in headers.items()})
    missing = F.array_except(needed, "heads")
    return tables.select("*", F.transform("heads", lambda h: F.try_element_at(field, h)).alias("names"), F.coalesce(
        other, F.when(F.size(missing) > 0, F.concat(F.lit("no header "), F.array_join(missing, ", ")))).alias("problem"))


def _by_field(values: Column) -> Column:
    """A map from field to value; of a field's columns the first one counts."""
    pairs = F.arrays_zip(F.col("names").alias("name"), values.alias("value"))
    return F.map_from_entries(F.filter(pairs, lambda p, i: p["name"].isNotNull() & (F.array_position("names", p["name"]) == i + 1)))


def _csv_rows(files: DataFrame) -> DataFrame:
    """Rows of headed CSV files. A file with a record of another length than
    its header was cut off."""
    def unquoted(field: Column) -> Column:
        inside = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), inside).otherwise(field)

    text = F.try_validate_utf8(F.col("content").cast("string"))
    lines = _of_format(files, "csv").select(*FILE_COLUMNS, F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0)).alias("lines"))
    tables = lines.select(*FILE_COLUMNS, F.transform("lines", lambda line: F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), unquoted)).alias("records"))
    tables = tables.withColumn("heads", F.transform(F.get("records", F.lit(0)), _header))
    uneven = F.exists("records", lambda r: F.size(r) != F.size("heads"))
    checked = _checked(tables, F.when(F.col("heads").isNull(), "unreadable").when(uneven, "cut off"))
    rows = checked.select(*FILE_COLUMNS, "names", "problem", F.posexplode_outer(F.when(
        F.col("problem").isNull(), F.slice("records", 2, F.size("records")))).alias("row_no", "record"))
    return rows.select(*FILE_COLUMNS, "row_no", _by_field(F.col("record")).alias("fields"), "problem")


def _json_rows(files: DataFrame) -> DataFrame:
    """Rows of JSON files that hold one object per column, from row number to value."""
    text = F.try_validate_utf8(F.col("content").cast("string"))
    columns = F.map_entries(F.from_json(text, "map<string,map<string,string>>"))
    tables = _of_format(files, "json").select(*FILE_COLUMNS, columns.alias("columns"))
    tables = tables.withColumn("heads", F.transform("columns", lambda c: _header(c["key"])))
    checked = _checked(tables, F.when(F.coalesce(F.size("columns"), F.lit(0)) < 1, "unreadable"))
    numbers = F.array_distinct(F.flatten(F.transform("columns", lambda c: F.coalesce(
        F.map_keys(c["value"]), F.array().cast("array<string>")))))
    rows = checked.select(*FILE_COLUMNS, "columns", "names", "problem",
                          F.explode_outer(F.when(F.col("problem").isNull(), numbers)).alias("row"))
    values = F.transform("columns", lambda c: F.try_element_at(c["value"], F.col("row")))
    return rows.select(*FILE_COLUMNS, F.col("row").try_cast("int").alias("row_no"), _by_field(values).alias("fields"), "problem")


def _fields(rows: DataFrame, names: list[str]) -> DataFrame:
    """The named fields as columns, null where a row has none."""
    return rows.select(*[c for c in rows.columns if c != "fields"],
                       *(F.try_element_at("fields", F.lit(name)).alias(name) for name in names))


def summary_file_rows(files: DataFrame) -> DataFrame:
    """Summary rows of all readable files, dated and typed. ``problem`` tells
    why a file has none; work_date is null for a day that the month lacks."""
    sheets = sheet_rows(_of_format(files, "xlsx"), SUMMARY_LAYOUTS).drop("sheet")
    rows = _fields(sheets.unionByName(_csv_rows(files)).unionByName(_json_rows(files)), ["day", *SUMMARY_MEASURES])
    numbers = {f: F.nanvl(F.col(f).try_cast("double"), F.lit(None).cast("double")) for f in ("day", *SUMMARY_MEASURES)}
    return (rows.withColumns(numbers)
            .filter(F.col("problem").isNotNull() | F.col("day").isNotNull())
            .withColumn("work_date", sheet_date(F.col("year"), F.col("month"), F.col("day"))))


def daily_summary_of_files(files: DataFrame) -> DataFrame:
    """The typed daily table of received files: one row per file and table row
    with a day that exists in its month."""
    return summary_file_rows(files).filter("problem IS NULL AND work_date IS NOT NULL").select(
        "file_id", "plant", "dept", "work_date", "row_no", F.col("target_uph").isNotNull().alias("is_workday"), *SUMMARY_MEASURES)


def day_sheet_rows(files: DataFrame, *depts: str) -> DataFrame:
    """Day-sheet rows of the workbooks of ``depts``, shaped as the rows of
    uploads (``upload_id`` is the file's id) and dated."""
    layouts = {d: DAY_LAYOUTS[d] for d in depts}
    names = dict.fromkeys(f for layout in layouts.values() for group in layout.headers for f in group)
    rows = _fields(sheet_rows(_of_format(files, "xlsx"), layouts), list(names))
    measures = [c for c in ("actual_qty", "input_hours", "actual_uph", "efficiency", "line_off") if c in rows.columns]
    return (rows.withColumns({c: F.col(c).try_cast("double") for c in measures} | {"sheet": F.col("sheet").try_cast("int")})
            .withColumn("work_date", sheet_date(F.col("year"), F.col("month"), F.col("sheet")))
            .withColumnRenamed("file_id", "upload_id"))


def rejected_report_files(files: DataFrame) -> DataFrame:
    """What received files hold that no table gets, and why: whole files (for
    the summary table or the day sheets), single sheets, and summary rows and
    sheets of days that the month lacks."""
    known = file_extension(F.col("file_name")).isin(*READER_FORMATS)
    named = ["file_id", "file_name"]
    other = files.filter(~known).select(*named, F.lit("file").alias("part"), F.lit("no reader for its format").alias("reason"))
    absent = F.lit("the month has no such day")
    summary = summary_file_rows(files).filter("problem IS NOT NULL OR work_date IS NULL").select(
        *named, F.when(F.col("problem").isNotNull(), "summary").otherwise(F.concat(F.lit("summary row "), F.col("row_no"))).alias("part"),
        F.coalesce("problem", absent).alias("reason"))
    days = day_sheet_rows(files, *DEPARTMENTS).filter("problem IS NOT NULL OR work_date IS NULL").select(
        F.col("upload_id").alias("file_id"), "file_name",
        F.coalesce(F.concat(F.lit("sheet "), F.col("sheet")), F.lit("day sheets")).alias("part"), F.coalesce("problem", absent).alias("reason"))
    return other.unionByName(summary).unionByName(days.distinct())
