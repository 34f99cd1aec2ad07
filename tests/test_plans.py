"""Plan properties: no Python in the reports' plans, no unpartitioned windows,
and results that do not depend on how the input is partitioned."""

import re

import pytest

from spokestat import jobs
from spokestat.operators import demand, economics, fleet, insights
from spokestat.sources import tables
from tests.compare import assert_same_rows

REPORTS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                 and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
                 and not n.startswith(("stream_", "import_")) and n not in {"path_fingerprint", "work_root"})

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

#: Least-distance moves are an optimisation problem that Spark's own expressions can't state.
PLANNED_IN_PANDAS = {"overnight_rebalancing_plan"}


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_and_no_global_window(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert any(node in plan for node in PYTHON_NODES) == (name in PLANNED_IN_PANDAS), name
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), f"{name}: unpartitioned window: {line}"


def test_results_do_not_depend_on_partitioning(spark, sf001):
    trips = tables.fleet_trips(spark, sf001)
    outs = []
    for n in (1, 13):
        t = trips.repartition(n)
        econ = economics.bike_economics(fleet.bike_rollup(t))
        outs.append((demand.monthly_summary(t).toPandas(), insights.category_summary(econ).toPandas(),
                     demand.activity_extremes(t).toPandas()))
    for a, b in zip(*outs):
        assert_same_rows(a, b, "repartitioned")
