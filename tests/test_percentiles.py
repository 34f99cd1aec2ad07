"""Distributed exact percentiles against a brute-force NumPy answer."""

import numpy as np
import pytest

from spokestat.operators.percentiles import exact_percentiles

LEVELS = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
NAMES = ["p0", "p25", "p50", "p75", "p99", "p100"]


def brute(values, p):
    return float(np.quantile(np.sort(np.asarray(values, dtype=float)), p))


def test_groups_with_ties_nulls_and_a_hot_group(spark):
    rng = np.random.default_rng(7)
    rows = []
    # a hot group holding most rows, spread over many range partitions
    rows += [("hot", float(x)) for x in rng.integers(0, 500, 20000)]
    rows += [("tied", 3.0)] * 50 + [("tied", None)] * 5
    rows += [("one", 42.0)]
    rows += [("small", float(x)) for x in (5, 1, 4, 2)]
    rows += [("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(13)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", LEVELS, NAMES).collect()}
    assert "empty" not in got
    for g in ("hot", "tied", "one", "small"):
        vals = [v for k, v in rows if k == g and v is not None]
        for p, name in zip(LEVELS, NAMES):
            assert getattr(got[g], name) == pytest.approx(brute(vals, p), rel=1e-12, abs=1e-9), (g, p)


def test_global_percentiles_and_empty_input(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(0, 1000, 5000).tolist()
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    row = exact_percentiles(df, [], "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).collect()
    assert len(row) == 1
    for p, got in zip([0.25, 0.5, 0.75], row[0]):
        assert got == pytest.approx(brute(vals, p), rel=1e-12)
    empty = exact_percentiles(df.where("v > 1e9"), [], "v", [0.5], ["m"]).collect()
    assert len(empty) == 1 and empty[0].m is None


def test_worked_example(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "n long")
    row = exact_percentiles(df, [], "n", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).first()
    assert (row.q1, row.q2, row.q3) == (1.75, 2.5, 4.75)
