"""Per-instrument stacking and blending of base models, fitted on their stored predictions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from barloom.features.steps import input_vector_expr
from barloom.functions.columns import add_columns, comma_join, string_literals
from barloom.models.linear import as_linear_models
from barloom.models.registry import register_models
from barloom.models.scoring import predict_linear
from barloom.models.training import model_name
from barloom.monitoring.predictions import (
    INSTRUMENT_DAY,
    STANDARD_TAGS,
    get_actual_closes,
    by_model,
)
from barloom.operators.least_squares import (
    FactoredGroup,
    fit_least_squares,
    compute_partial_factors,
    solve_factors,
    solve_linear,
)
from barloom.session import materialize
from barloom.sources.warehouse import Warehouse


def _pivot_with_actuals(
    predictions: DataFrame, prices: DataFrame, tags: Sequence[str]
) -> DataFrame:
    return by_model(predictions, tags).join(
        get_actual_closes(prices), INSTRUMENT_DAY, "left"
    )


def stack_models(
    warehouse: Warehouse, predictions: DataFrame, prices: DataFrame, tags: Sequence[str]
) -> DataFrame:
    """Fit and register a linear meta model ``meta_<instrument id>`` of the actual close on the tags' current predictions.

    No model is registered for an instrument whose least-squares solution is not unique. Returns the ``actual`` and the
    registered model's ``prediction`` for every day on which at least one tag has a prediction.
    """
    pivoted = materialize(
        add_columns(
            _pivot_with_actuals(predictions, prices, tags),
            model_name=model_name("'meta'"),
        )
    )
    fits = fit_least_squares(pivoted.dropna(), ["model_name"], tags, "actual").filter(
        "is_unique"
    )
    versions = register_models(
        warehouse, add_columns(as_linear_models(fits, tags), feature_set="'meta'")
    )
    models = add_columns(versions, input_names=f"array({string_literals(tags)})")
    rows = add_columns(pivoted, inputs=input_vector_expr(tags))
    scored = predict_linear(rows, models, ["model_name"], ["forecast_day"])
    return scored.select(*INSTRUMENT_DAY, "actual", "prediction")


def fit_blend_weights(
    predictions: DataFrame, prices: DataFrame, tags: Sequence[str] = STANDARD_TAGS
) -> DataFrame:
    """Fit per-instrument blend weights that minimize squared error, for the models that have current predictions.

    Weights are non-negative and sum to 1. They are fitted on the days on which all of those models have a value.
    """
    non_null_mask = " + ".join(
        f"IF({tag} IS NULL, 0, {1 << i})" for i, tag in enumerate(tags)
    )
    pivoted = add_columns(
        _pivot_with_actuals(predictions, prices, tags),
        models=f"bit_or({non_null_mask}) OVER (PARTITION BY instrument_id)",
    )
    examples = pivoted.filter(
        f"actual IS NOT NULL AND models > 0 AND models = {non_null_mask}"
    )

    # Because the weights sum to 1, the blend's residual is the weighted sum of the models' residuals.
    keys = ["instrument_id", "models"]
    residuals = f"array({comma_join(f'coalesce({tag} - actual, 0)' for tag in tags)})"
    factors = compute_partial_factors(examples, keys, residuals)
    blends = solve_factors(
        factors, keys, _solve_blend_weights, "weights array<double>, rmse double"
    )
    return (
        blends.selectExpr("*", "posexplode(weights) AS (place, weight)")
        .filter("bit_get(models, place) = 1")
        .selectExpr(
            "instrument_id",
            f"array({string_literals(tags)})[place] AS model_name",
            "n_rows AS n_days",
            "weight",
            "rmse",
        )
    )


def _solve_blend_weights(group: FactoredGroup) -> tuple[np.ndarray, float]:
    """Return the optimal weights and their RMSE.

    Non-negativity constraints are inactive for the models that the optimum uses, so solve every subset of models
    without them and keep the best feasible solution.
    """
    (_, model_mask), n_days, factor = group
    norms = np.linalg.norm(factor, axis=0)
    ranked_models = [i for i in np.argsort(norms) if model_mask >> i & 1]
    candidates = [np.eye(len(norms))[ranked_models[0]]]
    for subset_size in range(2, len(ranked_models) + 1):
        for base, *others in combinations(ranked_models, subset_size):
            weights = np.zeros(len(norms))
            residual_diffs = factor[:, others] - factor[:, [base]]
            weights[others], _ = solve_linear(
                residual_diffs, -factor[:, base], norms[others], n_days
            )
            weights[base] = 1 - weights.sum()
            candidates.append(weights)
    best = min(
        (weights for weights in candidates if weights.min() >= 0),
        key=lambda w: np.linalg.norm(factor @ w),
    )
    return best, np.linalg.norm(factor @ best) / np.sqrt(n_days)
