"""Cleaned SMT/EOL runs checked row by row against plain Python rules."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from taktline.plans import jobs
from tests import brute


def _current_rows(folder: str, dept: str) -> pd.DataFrame:
    wb = pd.read_parquet(f"{folder}/workbooks.parquet")
    wb = wb[wb.dept == dept].sort_values(["uploaded_at", "upload_id"])
    cur = wb.groupby(["plant", "dept", "year", "month"]).tail(1)
    rows = pd.read_parquet(f"{folder}/run_rows.parquet")
    return rows.merge(cur[["upload_id", "plant"]], on="upload_id")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("dept", ["SMT", "EOL"])
def test_runs_text_columns_match_python_rules(spark, folder, dept):
    raw = _current_rows(folder, dept).set_index(["upload_id", "sheet", "row_no"])
    job = jobs.load_runs_smt if dept == "SMT" else jobs.load_runs_eol
    got = job(spark, folder).select(
        "upload_id", "work_date", "row_no", "work_order", "start_time", "end_time",
        "reasons", "problem", "order_class").collect()
    assert got, "no runs"
    for r in got:
        src = raw.loc[(r.upload_id, r.work_date.day, r.row_no)]
        assert r.problem == bool(brute.full_reasons(src.reason_text, dept))
        assert r.work_order == brute.work_order(src.work_order, dept)
        expected_class = ("mass" if r.work_order.startswith("1")
                          else "trial" if r.work_order.startswith("3") else "other")
        assert r.order_class == expected_class


def test_downtime_reasons_match_python_rules(spark, folder):
    got = {(r.upload_id, r.work_date, r.row_no, r.category): r.reason
           for r in jobs.downtime_reasons(spark, folder).collect()}
    runs = {}
    for dept, job in (("SMT", jobs.load_runs_smt), ("EOL", jobs.load_runs_eol)):
        raw = _current_rows(folder, dept).set_index(["upload_id", "sheet", "row_no"])
        for r in job(spark, folder).select("upload_id", "work_date", "row_no").collect():
            text = raw.loc[(r.upload_id, r.work_date.day, r.row_no)].reason_text
            for category, body in brute.full_reasons(text, dept):
                runs[(r.upload_id, r.work_date, r.row_no, category)] = body
    assert got == runs


def test_run_search_matches_python_filter(spark, sf001):
    words = ["換線", "l0"]
    cols = ["line", "work_order", "model", "shift", "reasons", "order_class"]
    expected = set()
    for job in (jobs.load_runs_smt, jobs.load_runs_eol):
        for r in job(spark, sf001).collect():
            texts = [("" if getattr(r, c) is None else str(getattr(r, c))).lower() for c in cols]
            if all(any(w.lower() in t for t in texts) for w in words):
                expected.add((r.dept, r.upload_id, r.work_date, r.row_no))
    for r in jobs.load_runs_assy(spark, sf001).collect():
        reasons = ", ".join(x for x in (r.setup_notes, r.repair_notes) if x)
        values = [r.line, r.work_order, r.model, r.shift, reasons, r.order_class]
        texts = [("" if v is None else str(v)).lower() for v in values]
        if all(any(w.lower() in t for t in texts) for w in words):
            expected.add((r.dept, r.upload_id, r.work_date, r.block_id))
    got = {(r.dept, r.upload_id, r.work_date, r.row_id)
           for r in jobs.run_search(spark, sf001).collect()}
    assert got == expected
    assert got, "the search should find runs in the sample data"
