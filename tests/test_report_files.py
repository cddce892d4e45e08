"""Received report files: rows written to workbooks, CSV and JSON come back alike."""

from __future__ import annotations

import csv
import io
import json
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from taktline.operators.assy import clean_assy_runs
from taktline.operators.runs import clean_runs
from taktline.plans import files as jobs
from taktline.profiles import DAY_HEADER_ROW, DAY_HEADERS, SUMMARY_HEADERS, SUMMARY_SHEET
from taktline.sources import report_files
from taktline.sources.tables import Tables
from tests.frames import compare, spark_result

FILE = "file_id long, plant string, dept string, year int, month int, file_name string, content binary"
OFFICE = "http://schemas.openxmlformats.org"


def letters(column: int) -> str:
    return (letters((column - 1) // 26) if column > 26 else "") + chr(65 + (column - 1) % 26)


def workbook(sheets: dict[str, dict[tuple[int, int], object]]) -> bytes:
    """An XLSX file of cells by (row, column). Texts are shared strings in two
    pieces, numbers are stored by a formula, and an Exception is an error cell."""
    texts: dict[str, int] = {}
    out = io.BytesIO()
    main = f'xmlns="{OFFICE}/spreadsheetml/2006/main" xmlns:r="{OFFICE}/officeDocument/2006/relationships"'
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for number, cells in enumerate(sheets.values(), 1):
            rows: dict[int, str] = {}
            for (row, column), value in sorted(cells.items()):
                at = f'r="{letters(column)}{row}"'
                if isinstance(value, str):
                    cell = f'<c {at} t="s"><v>{texts.setdefault(value, len(texts))}</v></c>'
                elif isinstance(value, Exception):
                    cell = f'<c {at} t="e"><v>#DIV/0!</v></c>'
                else:
                    cell = f"<c {at}><f>A1</f><v>{value!r}</v></c>"
                rows[row] = rows.get(row, "") + cell
            body = "".join(f'<row r="{r}">{c}</row>' for r, c in rows.items())
            archive.writestr(f"xl/worksheets/s{number}.xml", f"<worksheet {main}><sheetData>{body}</sheetData></worksheet>")
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="x{i}"/>' for i, n in enumerate(sheets, 1))
        archive.writestr("xl/workbook.xml", f"<workbook {main}><sheets>{names}</sheets></workbook>")
        links = "".join(f'<Relationship Id="x{i}" Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1))
        archive.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{links}</Relationships>")
        items = "".join(f'<si><r><t>{escape(t[:2])}</t></r><r><t xml:space="preserve">{escape(t[2:])}</t></r></si>' for t in texts)
        archive.writestr("xl/sharedStrings.xml", f"<sst {main}>{items}</sst>")
    return out.getvalue()


def spaced(header: str) -> str:
    return f" {header[:2]}\n  {header[2:]}"


@pytest.mark.parametrize("dept", ["SMT", "EOL", "ASSY"])
def test_all_formats_give_one_summary(spark, dept):
    headers = list(SUMMARY_HEADERS[dept].values())
    table = [[day, None if day == 2 else 0.5, *(float(day * i) if day and i % 5 else None for i in range(len(headers) - 2))]
             for day in (1, 2, None, 3, 28, 31)]
    cells = {(4, 8 + i): spaced(h) for i, h in enumerate(headers)}
    cells |= {(5 + r, 8 + i): v for r, row in enumerate(table) for i, v in enumerate(row) if v is not None}
    cells[5 + 1, 9] = ZeroDivisionError()
    text = io.StringIO()
    csv.writer(text).writerows([map(spaced, headers), *table])
    columns = {spaced(h): {str(r): row[i] for r, row in enumerate(table)} for i, h in enumerate(headers)}
    contents = {"a.XLSX": workbook({"1": {}, SUMMARY_SHEET[dept]: cells}), "b.csv": text.getvalue().encode(),
                "c.Json": json.dumps(columns).encode()}
    files = spark.createDataFrame([(i, "P", dept, 2023, 2, n, c) for i, (n, c) in enumerate(contents.items())], FILE)
    found = (report_files.daily_summary_of_files(files).drop("file_id").select(F.struct("*").alias("row"))
             .groupBy("row").count().collect())
    assert [r["count"] for r in found] == [3] * 4
    assert sorted((r.row.work_date.day, r.row.row_no, r.row.is_workday) for r in found) == [
        (1, 0, True), (2, 1, False), (3, 3, True), (28, 4, True)]
    assert {r.row.planned_hours for r in found} == {None}
    assert {r.row.target_qty for r in found} == {1.0, 2.0, 3.0, 28.0}
    rejected = report_files.rejected_report_files(files).filter("part = 'summary row 5'").collect()
    assert [r.reason for r in rejected] == ["the month has no such day"] * 3


@pytest.mark.parametrize("dept", ["SMT", "EOL", "ASSY"])
def test_day_sheets_give_the_runs_of_their_rows(spark, sf001, dept):
    t = Tables(spark, sf001)
    source = t.assy_rows if dept == "ASSY" else t.run_rows
    upload = source.join(t.workbooks.filter(F.col("dept") == dept), "upload_id").agg(F.min("upload_id")).first()[0]
    rows = source.filter((F.col("upload_id") == upload) & (F.col("sheet") <= 28))
    top, groups, sheets = DAY_HEADER_ROW[dept], DAY_HEADERS[dept], {}
    for row in rows.collect():
        cells = sheets.setdefault(str(row.sheet), {})
        column = 1
        for group, header in groups.items():
            cells[top, column] = spaced(header)
            for field in group:
                if row[field] not in (None, ""):
                    cells[top + 1 + row.row_no, column] = row[field]
                column += 2 if len(group) == 1 else 1
    files = spark.createDataFrame([(upload, "P", dept, 2023, 2, "x.xlsx", workbook(sheets))], FILE)
    clean = clean_assy_runs if dept == "ASSY" else clean_runs
    dated = rows.withColumns({"plant": F.lit("P"), "dept": F.lit(dept), "year": F.lit(2023), "month": F.lit(2),
                              "work_date": F.make_date(F.lit(2023), F.lit(2), "sheet")})
    want, got = clean(dated), clean(report_files.day_sheet_rows(files, dept))
    assert want.count() > 10
    assert compare(spark_result(got), spark_result(want), want.columns) is None


def test_unusable_files_are_named_and_stop_nothing(spark):
    whole = workbook({"1": {(9, 1): "班別"}, "2": {}, "說明": {(1, 1): "x"}})
    contents = [("a.xlsx", whole[:-40]), ("b.xlsx", None), ("c.xlsx", whole), ("d.pdf", b"x"), ("noending", b"x"),
                ("e.csv", b"\xff\xfe"), ("f.csv", b"a,b\n1\n"), ("g.json", b'{"a": {"0": 1'), ("h.json", b"{}"), ("i.csv", b"")]
    files = spark.createDataFrame([(i, "P", "SMT", 2023, 2, *c) for i, c in enumerate(contents)], FILE)
    assert report_files.daily_summary_of_files(files).isEmpty()
    found = {(r.file_name, r.part): r.reason for r in report_files.rejected_report_files(files).collect()}
    assert {name for name, _ in found} == {name for name, _ in contents}
    assert found["f.csv", "summary"] == "cut off"
    assert found["c.xlsx", "sheet 1"].startswith("no header 線別")
    assert found["c.xlsx", "sheet 2"] == "no header row"


def test_jobs_over_received_files(spark, sf001):
    days, runs = jobs.load_summary_files(spark, sf001), jobs.load_day_sheet_files(spark, sf001)
    assert days.groupBy("file_id", "row_no").count().filter("count > 1").isEmpty() and days.count() > 50
    assert runs.groupBy("file_id", "work_date", "row_id").count().filter("count > 1").isEmpty()
    assert {r.dept for r in runs.select("dept").distinct().collect()} == {"SMT", "EOL", "ASSY"}
