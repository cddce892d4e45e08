"""Generated reason cells and clock/work-order text: the Spark expressions
agree with the plain-Python rules on every generated value.

All generated values are made up for the test.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taktline.functions.reasons import display_reasons, has_reason, reason_entries
from taktline.functions.text import normalize_clock, work_order_text
from taktline.profiles import REASON_HEADINGS, reason_template
from tests import brute

PIECES = ["換線", "1.5H", "2.", " ", "\n", "　", "5S", "治具", "：", ":", "3.", "x", "1", "."]


def _cells(dept):
    labels = [h.label for h in REASON_HEADINGS[dept]]
    piece = st.sampled_from(PIECES + labels)
    return st.lists(st.lists(piece, max_size=12).map("".join), min_size=1, max_size=40)


def _compare(spark, texts, dept):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(display_reasons(F.col("t"), dept).alias("d"),
                    has_reason(F.col("t"), dept).alias("p"),
                    reason_entries(F.col("t"), dept).alias("e")).collect()
    for text, row in zip(texts, got):
        assert (row.d == "") == (text.strip() == reason_template(dept)), repr(text)
        full = brute.full_reasons(text, dept)
        assert row.p == bool(full), repr(text)
        assert [(e["category"], e["reason"]) for e in row.e] == full, repr(text)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=_cells("SMT"))
def test_generated_smt_reason_cells(spark, texts):
    _compare(spark, texts, "SMT")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=_cells("EOL"))
def test_generated_eol_reason_cells(spark, texts):
    _compare(spark, texts, "EOL")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="0123456789:.'\" -1900", max_size=20)),
                       min_size=1, max_size=50))
def test_generated_clock_and_order_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(normalize_clock(F.col("v")).alias("c"),
                    *[work_order_text(F.col("v"), d).alias(d) for d in ("SMT", "EOL", "ASSY")]).collect()
    for v, row in zip(values, got):
        assert len(row.c) == (0 if v is None else 5 if v.startswith("1900") or len(v) == 5 else max(0, len(v) - 3)), repr(v)
        for d in ("SMT", "EOL", "ASSY"):
            assert row[d] == brute.work_order(v, d), (d, repr(v))
