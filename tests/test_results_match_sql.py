"""Compare each job that has a reference SQL statement against that statement's result, on two datasets.

``sample`` is the sample data with default settings. ``odd`` is the hand-written edge-case data, with thresholds low
enough to force the jobs' large-data plans: splitting time series, salting keys and shuffling lookup tables.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from barloom.catalog import get_package_queries
from barloom.session import BROADCAST_ROWS, GROUP_ROWS
from tests.helpers import assert_same_rows, run_sql

CASES = {
    name: (query, statement)
    for package in ("market", "features", "serving", "monitoring", "streaming")
    for name, query in get_package_queries(package).items()
    if (
        statement := getattr(
            import_module(f"barloom.{package}.sql"), name.upper(), None
        )
    )
}
LOW_LIMITS = {GROUP_ROWS: 64, BROADCAST_ROWS: 0}
# Higher moments and single-precision scaling are less accurate near zero, so they need a looser tolerance.
ABSOLUTE_TOLERANCE = {"rolling_shape": 1e-6, "sequence_features": 1e-6}


def compare(spark, folder, name):
    query, statement = CASES[name]
    expected = run_sql(folder, statement)
    assert expected.num_rows > 0
    assert_same_rows(
        query(spark, folder), expected, atol=ABSOLUTE_TOLERANCE.get(name, 1e-9)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir):
    """Run the selected comparisons concurrently, since a single job on tables this small leaves most cores idle."""
    low_limit_spark = spark.newSession()
    for setting, value in LOW_LIMITS.items():
        low_limit_spark.conf.set(setting.name, str(value))
    inputs = {"sample": (spark, data_dir), "odd": (low_limit_spark, odd_dir)}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    case_keys = [(params["tables"], params["name"]) for params in selected_params]
    yield {
        (tables, name): pool.submit(compare, *inputs[tables], name)
        for tables, name in case_keys
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_result_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
