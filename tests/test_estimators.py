"""Tests for configurable estimators and hyperparameter search, using NumPy as the reference."""

import json

import numpy as np
import pytest

from barloom.features.sql import CLEAN_BARS
from barloom.models import neighbours, queries
from barloom.models.neighbours import NearestNeighbours, mean_of_nearest
from barloom.plans.tuning_plan import TuningPlan
from barloom.schemas import BAR_VALUES, INSTRUMENTS, PRICE_DATA
from barloom.sources.configs import bundled_config_path
from tests.brute_force import DAILY_FEATURES, labelled, rmse, fit_scaled_ridge
from tests.helpers import bars, column, make_df, records, table


def feature_names(df):
    return [
        name
        for name in df.columns
        if name not in ("instrument_id", "date_time", "target", "later")
    ]


def test_pruned_search_finds_nearest_neighbours_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 1000)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5000, 4))
    targets = rng.normal(size=5000)
    query_points = 3 * rng.normal(size=(200, 4))
    ddl = "key int, date_time int, inputs array<double>, target double"
    train_df = make_df(
        spark, ddl, [(0, n, list(point), targets[n]) for n, point in enumerate(points)]
    )

    (model,) = records(NearestNeighbours(3).fit(train_df, ["key"]))

    nearest_indices = np.argsort(
        np.linalg.norm(query_points[:, None] - points, axis=2)
    )[:, :3]
    np.testing.assert_allclose(
        mean_of_nearest(model["packed"], query_points),
        targets[nearest_indices].mean(axis=1),
    )
    assert len(model["packed"]) == 5


# A user-defined module that executors cannot import. One estimator is fitted in memory, the other on Spark.
CUSTOM_MODULE_SOURCE = """
from dataclasses import dataclass

import numpy as np

from barloom.functions.columns import aggregate
from barloom.models.regressor import LINEAR, Regressor


class Drift:
    def __init__(self, damping=1.0):
        self.damping = damping

    def fit(self, inputs, targets):
        self.step, self.n_rows = np.median(targets - inputs[:, 0]), len(targets)

    def predict(self, inputs):
        assert self.n_rows < 25
        return inputs[:, 0] + self.damping * self.step


@dataclass(frozen=True)
class Mean(Regressor):
    form = LINEAR

    def fit(self, examples, keys):
        return aggregate(examples, keys, intercept="avg(target)", coefficients="array_repeat(0D, max(size(inputs)))")
"""


def test_tuning_matches_numpy_rmse_and_refits_best_candidate(spark, data_dir):
    trials_by_instrument = dict(
        list(
            table(queries.tune_models(spark, data_dir))
            .to_pandas()
            .groupby("instrument_id")
        )
    )
    assert len(trials_by_instrument) > 10
    for instrument_id, pdf in labelled(data_dir, DAILY_FEATURES).groupby(
        "instrument_id"
    ):
        if len(pdf) <= 140:
            continue

        def compute_rmse(features, penalty, eval_start, eval_end):
            model = fit_scaled_ridge(
                pdf[features][:eval_start], pdf["target"][:eval_start], penalty
            )[0]
            return rmse(
                pdf["target"][eval_start:eval_end],
                model(pdf[features][eval_start:eval_end]),
            )

        grid = [
            (features, 10.0**power)
            for features in (list(BAR_VALUES), feature_names(pdf))
            for power in range(-3, 2)
        ]
        trials = trials_by_instrument.pop(instrument_id).sort_values("candidate")
        expected = [
            [n, len(features), penalty, len(pdf) - 140]
            for n, (features, penalty) in enumerate(grid, 1)
        ]
        assert (
            trials[["candidate", "n_inputs", "penalty", "n_train"]].values.tolist()
            == expected
        )
        np.testing.assert_allclose(
            trials["rmse_val"],
            [compute_rmse(*params, -140, -60) for params in grid],
            rtol=1e-6,
            atol=1e-6,
        )
        (best,) = trials[trials["is_best"]].itertuples()
        assert (
            best.rmse_val == trials["rmse_val"].min()
            and trials["rmse_holdout"].count() == 1
        )
        assert best.rmse_holdout == pytest.approx(
            compute_rmse(*grid[best.candidate - 1], -60, None), abs=1e-6, rel=1e-6
        )
    assert not trials_by_instrument


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        ("alpha: [", "beta: [", "Bad parameters"),
        ("[0.001, 0.01, 0.1, 1.0, 10.0]", "1", "list of values"),
        ("[0.001, 0.01, 0.1, 1.0, 10.0]", "[]", "at least one choice"),
        ("validation_rows: 80", "validation_rows: 0", "validation rows"),
        ("name: select", "name: choose", "Unknown steps"),
    ],
)
def test_rejects_invalid_tuning_config(tmp_path, old, new, complaint):
    text = (
        bundled_config_path("tune_models")
        .read_text()
        .replace("features.yaml", str(bundled_config_path("features")))
    )
    (tmp_path / "tune.yaml").write_text(text.replace(old, new))
    with pytest.raises(ValueError, match=complaint):
        TuningPlan.load(tmp_path / "tune.yaml")
