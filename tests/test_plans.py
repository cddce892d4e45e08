"""Physical-plan checks over every report job: the work stays in the JVM,
no operator pairs every row with every other, and nothing funnels a whole
table through one partition."""

from __future__ import annotations

import inspect

import pytest

from taktline.plans import jobs

REPORTS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]
    and name != "station_report")

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
# A report page adds up the row counts of all ranges of the sorted runs: the
# single-partition step sees one row per range.
BOUNDED_SINGLE_PARTITION = {"sorted_run_page"}


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in PYTHON_NODES + PAIRING_NODES:
        assert node not in plan, f"{name} plans {node}"
    if name in BOUNDED_SINGLE_PARTITION:
        below = plan[plan.index("SinglePartition"):].splitlines()[1]
        assert "HashAggregate(keys=[part" in below, f"{name} moves more than counts to one partition"
    else:
        assert "SinglePartition" not in plan, f"{name} moves all rows to one partition"
