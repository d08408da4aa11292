"""Tests for learned ensembles and approximate error quantiles against brute-force references."""

from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest

from barloom.monitoring import blending, queries
from barloom.monitoring.predictions import get_current_predictions
from barloom.monitoring.sql import SCORED_PREDICTIONS
from barloom.schemas import MODEL_VERSIONS, PREDICTIONS, PRICE_DATA
from tests.helpers import (
    assert_within_rank_error,
    bars,
    make_df,
    collect_as_dict,
    records,
    run_sql,
    table,
)

both_table_sets = pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])


def days_by_instrument(input_dir, model_names):
    pivot_exprs = ", ".join(
        f"max(predicted_value) FILTER (model_name = '{name}') AS {name}"
        for name in model_names
    )
    daily_sql = f"""SELECT instrument_id, forecast_day, max(actual) AS actual, {pivot_exprs}
        FROM ({SCORED_PREDICTIONS}) WHERE model_name IN {model_names} GROUP BY ALL ORDER BY 1, 2"""
    return run_sql(input_dir, daily_sql).to_pandas().groupby("instrument_id")


@both_table_sets
def test_stacking_matches_numpy(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result_pdf = table(queries.ensemble_stacking(spark, input_dir)).to_pandas()
    result_groups = result_pdf.sort_values("forecast_day").groupby("instrument_id")
    for (_, stacked_pdf), (_, daily_pdf) in zip(
        result_groups, days_by_instrument(input_dir, ("lr", "rf")), strict=True
    ):
        train_pdf = daily_pdf.dropna().assign(one=1.0)
        weights, _, rank, _ = np.linalg.lstsq(
            train_pdf[["one", "lr", "rf"]], train_pdf["actual"], rcond=1e-13
        )
        expected = (
            weights[0] + weights[1] * daily_pdf["lr"] + weights[2] * daily_pdf["rf"]
            if rank == 3
            else np.nan
        )
        np.testing.assert_allclose(stacked_pdf["actual"], daily_pdf["actual"])
        np.testing.assert_allclose(
            stacked_pdf["prediction"], expected, rtol=1e-7, atol=1e-9
        )


def test_meta_model_is_registered_only_if_fit_has_unique_solution(spark, warehouse):
    base_predictions = {
        1: [(1, 5), (2, 3), (4, 4), (8, 0)],
        2: [(1, 2), (2, 4), (3, 6), (4, 8)],
        3: [(1, 5), (2, 3)],
    }
    rows = [
        (instrument_id, datetime(2024, 1, 2) + timedelta(days=day), value, model_name)
        for instrument_id, pairs in base_predictions.items()
        for day, pair in enumerate(pairs)
        for model_name, value in zip(("lr", "rf"), pair)
    ]
    current_df = get_current_predictions(
        make_df(spark, PREDICTIONS, [(row_id, *row) for row_id, row in enumerate(rows)])
    )
    price_rows = [
        row
        for instrument_id, pairs in base_predictions.items()
        for row in bars([1 + 2 * lr - rf for lr, rf in pairs], instrument_id)
    ]

    blending.stack_models(
        warehouse, current_df, make_df(spark, PRICE_DATA, price_rows), ("lr", "rf")
    )

    (model,) = records(warehouse.read(MODEL_VERSIONS))
    assert (model["model_name"], model["feature_set"], model["intercept"]) == (
        "meta_1",
        "meta",
        pytest.approx(1),
    )
    assert {
        term["feature"]: term["weight"] for term in model["weights"]
    } == pytest.approx({"lr": 2, "rf": -1})


@both_table_sets
def test_learned_weights_are_no_worse_than_grid_search(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result = dict(
        iter(
            table(queries.ensemble_weights(spark, input_dir))
            .to_pandas()
            .groupby("instrument_id")
        )
    )
    for instrument_id, daily_pdf in days_by_instrument(input_dir, ("lr", "rf", "xgb")):
        model_names = [
            name for name in ("lr", "rf", "xgb") if daily_pdf[name].notna().any()
        ]
        residuals = (
            daily_pdf[model_names].sub(daily_pdf["actual"], axis=0).dropna().to_numpy()
        )
        if residuals.size:
            blend_pdf = result.pop(instrument_id).sort_values("model_name")
            percent_combinations = product(range(101), repeat=len(model_names) - 1)
            grid = [
                (*percents, 100 - sum(percents))
                for percents in percent_combinations
                if sum(percents) <= 100
            ]
            rmses = np.sqrt(
                np.mean(
                    (
                        residuals
                        @ np.vstack([blend_pdf["weight"], np.array(grid) / 100]).T
                    )
                    ** 2,
                    axis=0,
                )
            )
            assert (list(blend_pdf["model_name"]), blend_pdf["n_days"].max()) == (
                model_names,
                len(residuals),
            )
            assert blend_pdf["weight"].min() >= 0 and blend_pdf[
                "weight"
            ].sum() == pytest.approx(1)
            assert [rmses[0], rmses.min()] == pytest.approx(
                [blend_pdf["rmse"].max()] * 2, rel=1e-9
            )
    assert not result


def test_error_quantiles_are_within_rank_error_bounds(spark, data_dir):
    errors_sql = f"""SELECT model_name, list(error) AS errors
        FROM ({SCORED_PREDICTIONS}) WHERE error IS NOT NULL GROUP BY 1"""
    errors_by_model = collect_as_dict(
        run_sql(data_dir, errors_sql), "model_name", "errors"
    )
    for row in records(queries.approx_error_quantiles(spark, data_dir)):
        errors = errors_by_model.pop(row["model_name"])
        assert row["n_scored"] == len(errors)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert_within_rank_error(row[name], errors, quantile, 0.002)
    assert not errors_by_model
