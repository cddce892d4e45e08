"""Displayed clock and reason texts against values worked out by hand.

The cells are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taktline.functions.reasons import display_reasons
from taktline.functions.text import normalize_clock
from taktline.profiles import NO_ANOMALY, REASON_HEADINGS, reason_template

CLOCKS = [(None, ""), ("08:00:00", "08:00"), ("08:00", "08:00"), ("8:00", "8"),
          ("1900-01-01 00:00:00", "00:00"), ("23:59:59", "23:59")]


def test_clock_text(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CLOCKS)], "i int, c string")
    got = [r.t for r in df.orderBy("i").select(normalize_clock(F.col("c")).alias("t")).collect()]
    assert got == [t for _, t in CLOCKS]


@pytest.mark.parametrize("dept", ["SMT", "EOL"])
def test_reason_text(spark, dept):
    first, second, *_ = REASON_HEADINGS[dept]
    cells = [(None, ""), (reason_template(dept), ""), (f" {reason_template(dept)}\n", ""), ("free text", NO_ANOMALY),
             (f"{first.label} new part 3.", f"{first.category}:new part"),
             (f"{first.label}a 2.{second.label}b 3.", f"{first.category}:a, {second.category}:b")]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cells)], "i int, c string")
    got = [r.t for r in df.orderBy("i").select(display_reasons(F.col("c"), dept).alias("t")).collect()]
    assert got == [t for _, t in cells]
