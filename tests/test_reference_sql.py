"""Every report against its reference SQL run in DuckDB over the same tables."""

import os

import pytest

from spokestat import jobs
from spokestat.operators import sql
from tests.compare import assert_same_rows, duck_tables
from tests.conftest import data_root

# Statements that only define shared inputs of the others.
HELPERS = {"trips", "trip_labels", "priced_trips", "bike_rollup", "merged_rides"}
REPORTS = [n for n in sql.names() if n not in HELPERS]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, sf001, name):
    result = getattr(jobs, name)(spark, sf001).toPandas()
    expected = duck_tables(sf001).sql(sql.load(name)).df()
    assert_same_rows(result, expected, name)


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_odd_rows(spark, name):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    result = getattr(jobs, name)(spark, odd).toPandas()
    expected = duck_tables(odd).sql(sql.load(name)).df()
    assert_same_rows(result, expected, name)
