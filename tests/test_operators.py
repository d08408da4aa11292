"""Tests for the generic DataFrame operators against brute-force references."""

from datetime import timedelta

import numpy as np
import pytest

from barloom.operators.least_squares import fit_least_squares
from barloom.operators.quantiles import with_exact_median
from barloom.operators.ranges import semi_join_ranges, join_ranges
from barloom.operators.ranking import add_global_row_number
from barloom.operators.skew import GroupSizes
from barloom.schemas import PRICE_DATA, SERIES_KEY
from barloom.session import GROUP_ROWS
from tests.helpers import at, bars, column, make_df, collect_as_dict, records


def test_range_joins_match_nested_loop_join(spark, tune):
    tune(GROUP_ROWS, 8)
    rng = np.random.default_rng(0)

    def at_minute(offset):
        return at("1969-12-30") + timedelta(minutes=int(offset))

    times = [at_minute(n) for n in rng.choice(6000, 400, replace=False)]
    bounds = [
        (at_minute(n), at_minute(n + rng.integers(-20, 150)))
        for n in rng.integers(0, 6000, 40)
    ]
    bounds += [
        (None, at_minute(300)),
        (at_minute(5900), None),
        *[(times[0], times[0])] * 30,
    ]
    ddl = "id int, instrument_id bigint, bar_interval string, range_start timestamp, range_end timestamp"
    ranges_df = make_df(
        spark, ddl, [(range_id, 1, "1m", *pair) for range_id, pair in enumerate(bounds)]
    )
    prices_df = make_df(
        spark,
        PRICE_DATA,
        bars(np.ones(400), 1, "1m", times) + bars(np.ones(400), 2, "1m", times),
    )
    expected = [
        (n, time)
        for n, (start, end) in enumerate(bounds)
        for time in times
        if (start or time) <= time <= (end or time)
    ]

    joined_rows = records(join_ranges(ranges_df, prices_df, SERIES_KEY, "id"))

    assert sorted((row["id"], row["date_time"]) for row in joined_rows) == sorted(
        expected
    )
    assert column(
        semi_join_ranges(prices_df, ranges_df, SERIES_KEY), "date_time"
    ) == sorted({time for _, time in expected})


def test_salting_splits_only_skewed_groups(spark):
    df = spark.range(3000).selectExpr("id", "IF(id < 1000, -1, id % 100) AS key")
    salted_df = GroupSizes.measure(df, ["key"], limit=100).salt(df, ["id"])
    group_sizes = salted_df.groupBy("key", "_salt").count().collect()

    assert len(group_sizes) == 100 + 10
    assert max(row["count"] for row in group_sizes) < 150


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_global_row_number_is_ordered_across_partitions(spark, tune, n_rows):
    tune(GROUP_ROWS, 60)
    df = spark.range(n_rows).selectExpr("xxhash64(id) AS key")
    assert column(
        add_global_row_number(df, ["key"], "place", n_rows), "place", order="key"
    ) == list(range(1, n_rows + 1))


def test_median_is_exact_for_tiny_tied_and_large_groups(spark):
    rng = np.random.default_rng(1)
    groups = {
        size: rng.lognormal(0, 5, size) for size in (1, 2, 3, 4, 1001, 120_000, 120_001)
    }
    groups |= {-1: np.ones(10), -2: np.repeat([0.0, 5.0], 300)}
    pairs = [(key, value) for key, group in groups.items() for value in group]
    df = make_df(
        spark,
        "id int, key int, value double",
        [(row_id, *pair) for row_id, pair in enumerate(pairs)],
    )

    medians_df = with_exact_median(df, ["key"], "value", "middle", ["id"])

    assert collect_as_dict(medians_df, "key", "middle") == {
        key: np.median(group) for key, group in groups.items()
    }


def test_least_squares_matches_numpy_on_ill_conditioned_groups(spark):
    rng = np.random.default_rng(2)
    base_values = 1e5 + rng.normal(0, 1e3, 25_000)
    groups = {
        "spread over tasks": np.c_[
            base_values, base_values + rng.normal(0, 1e-3, len(base_values))
        ],
        "collinear": np.c_[base_values[:50], 2 * base_values[:50] + 0.1],
        "constant": np.c_[np.full(50, 0.1), np.zeros(50)],
        "two rows": rng.normal(size=(2, 2)),
        "one row": rng.normal(size=(1, 2)),
    }
    targets = {
        name: inputs @ [-500, 501] + rng.normal(0, 1, len(inputs))
        for name, inputs in groups.items()
    }
    rows = [
        (name, *row) for name in groups for row in np.c_[groups[name], targets[name]]
    ]
    train_df = make_df(
        spark, "name string, a double, b double, y double", rows
    ).repartition(5)

    for fit in records(fit_least_squares(train_df, ["name"], ["a", "b"], "y")):
        inputs, target = groups[fit["name"]], targets[fit["name"]]
        centred = inputs - inputs.mean(axis=0)
        expected_residuals = (
            target
            - target.mean()
            - centred @ np.linalg.lstsq(centred, target - target.mean(), rcond=1e-10)[0]
        )
        residuals = target - fit["intercept"] - inputs @ fit["coefficients"]
        assert fit["n_rows"] == len(target)
        assert fit["is_unique"] == (fit["name"] == "spread over tasks")
        assert [fit["rmse"], np.sqrt(np.mean(residuals**2))] == pytest.approx(
            [np.sqrt(np.mean(expected_residuals**2))] * 2, abs=1e-6
        )
