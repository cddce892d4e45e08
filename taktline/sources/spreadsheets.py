"""Rows of XLSX workbooks held in a binary column.

A workbook is a ZIP archive of XML parts. Tasks find the wanted sheets through
the archive's directory and read each one cell by cell, so a sheet's rows are
all that is held of it.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, KeyError, IndexError, ValueError, RuntimeError,
              NotImplementedError, ElementTree.ParseError)
_ROWS_AT_ONCE = 20_000

SHEET_ROWS = ("file_id long, file_name string, plant string, dept string, year int, month int, sheet string, "
              "row_no int, fields map<string,string>, problem string")


class Layout(NamedTuple):
    """Which sheets of a department's workbooks to read, and how."""

    sheets: str
    """Pattern of their names."""
    header_row: int
    headers: dict[tuple[str, ...], str]
    """Header text, without white space, of each group of neighbouring fields."""
    blank_rows: bool = False
    """Whether rows that the sheet leaves out are returned as empty ones."""


def _texts(part: io.IOBase) -> list[str]:
    """The shared strings, the pieces of rich text joined."""
    found = []
    for _, item in ElementTree.iterparse(part):
        if item.tag.endswith("}si"):
            found.append("".join(t.text or "" for t in (*item.findall("{*}t"), *item.findall("{*}r/{*}t"))))
            item.clear()
    return found


def _column(reference: str) -> int:
    number = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        number = number * 26 + ord(letter) - 64
    return number


def _value(cell: ElementTree.Element, texts: list[str]) -> str | None:
    """A cell's stored value as text; whole numbers have no decimals."""
    kind, stored = cell.get("t", "n"), cell.findtext("{*}v")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter() if t.tag.endswith("}t")) or None
    if stored is None or kind == "e":
        return None
    if kind == "s":
        return texts[int(stored)] or None
    if kind == "n" and not stored.isdecimal():
        number = float(stored)
        return str(int(number)) if number.is_integer() else stored
    return stored or None


def _rows(part: io.IOBase, texts: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """Row numbers and the values of their cells by column number."""
    number = 0
    for _, row in ElementTree.iterparse(part):
        if row.tag.endswith("}row"):
            number = int(row.get("r", number + 1))
            cells, column = {}, 0
            for cell in row.findall("{*}c"):
                column = _column(cell.get("r")) if cell.get("r") else column + 1
                value = _value(cell, texts)
                if value is not None:
                    cells[column] = value
            yield number, cells
            row.clear()


def _table(part: io.IOBase, texts: list[str], layout: Layout) -> Iterator[tuple[int, dict[str, str]]]:
    """The rows below a sheet's header, as values by field; blank cells have none."""
    places, expected = None, 0
    for number, cells in _rows(part, texts):
        if number == layout.header_row:
            heads: dict[str, int] = {}
            for column, text in cells.items():
                heads.setdefault(re.sub(r"\s+", "", text), column)
            missing = [h for h in layout.headers.values() if h not in heads]
            if missing:
                raise ValueError(f"no header {', '.join(missing)}")
            places = {heads[h] + i: field for group, h in layout.headers.items() for i, field in enumerate(group)}
        elif number > layout.header_row:
            if places is None:
                break
            row = number - layout.header_row - 1
            if layout.blank_rows:
                yield from ((i, {}) for i in range(expected, row))
            expected = row + 1
            yield row, {places[column]: value for column, value in cells.items() if column in places}
    if places is None:
        raise ValueError("no header row")


def read_workbook(content: bytes | None, layout: Layout) -> Iterator[tuple]:
    """(sheet, row_no, fields, problem) of every row of the wanted sheets.

    A sheet that cannot be read gives one row with the problem instead of its
    rows, and so does a workbook, for which the sheet is null.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        targets = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))}
        sheets = [(s.get("name"), targets[s.get(_RELATION)].removeprefix("/xl/"))
                  for s in ElementTree.fromstring(archive.read("xl/workbook.xml")).iter() if s.tag.endswith("}sheet")]
        texts = []
        if "xl/sharedStrings.xml" in archive.namelist():
            with archive.open("xl/sharedStrings.xml") as part:
                texts = _texts(part)
    except UNREADABLE as error:
        yield None, None, {}, f"unreadable: {error}"
        return
    wanted = [(name, target) for name, target in sheets if re.fullmatch(layout.sheets, name)]
    if not wanted:
        yield None, None, {}, "no such sheet"
    for name, target in wanted:
        try:
            with archive.open(f"xl/{target}") as part:
                rows = list(_table(part, texts, layout))
        except UNREADABLE as error:
            yield name, None, {}, str(error)
        else:
            yield from ((name, row, fields, None) for row, fields in rows)


def sheet_rows(files: DataFrame, layouts: dict[str, Layout]) -> DataFrame:
    """The rows of the sheets that ``layouts`` names by department, from
    ``files`` (file_id, file_name, plant, dept, year, month, content), with the
    columns of ``SHEET_ROWS``. A row with a problem stands for a sheet or file
    without rows. Files are dealt evenly over the tasks, and one is decoded at a time."""
    names = [column.split()[0] for column in SHEET_ROWS.split(", ")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), *[pa.string()] * 3, *[pa.int32()] * 2, pa.string(), pa.int32(), pa.map_(pa.string(), pa.string()), pa.string())
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*held, strict=True)) or [()] * len(names)
            held.clear()
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for batch in batches:
            about = zip(*(batch.column(n).to_pylist() for n in names[:6]), strict=True)
            for file, content in zip(about, batch.column("content"), strict=True):
                for sheet, number, fields, problem in read_workbook(content.as_py(), layouts[file[3]]):
                    held.append((*file, sheet, number, list(fields.items()), problem))
                    if len(held) >= _ROWS_AT_ONCE:
                        yield flush()
        yield flush()

    known = files.filter(F.col("dept").isin(*layouts)).select(*names[:6], "content")
    return known.mapInArrow(decode, SHEET_ROWS)
