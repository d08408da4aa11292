"""Error metrics for current predictions against actual closes. MAPE is a fraction, not a percentage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.features.rolling import Lags, Regime
from barloom.features.steps import run_steps, series_from_prices
from barloom.functions.columns import add_columns, aggregate
from barloom.functions.intervals import IS_DAILY
from barloom.functions.numbers import rmse
from barloom.functions.times import utc_date
from barloom.monitoring.predictions import (
    INSTRUMENT_DAY,
    INSTRUMENT_MODEL,
    get_actual_closes,
    with_errors,
)
from barloom.operators.quantiles import with_exact_median
from barloom.serving.routing import THRESHOLD
from barloom.session import materialize

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_errors_per_model(predictions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the total and scored prediction counts, MAPE and RMSE per instrument and model."""
    return aggregate(
        with_errors(predictions, get_actual_closes(prices)),
        INSTRUMENT_MODEL,
        n_predictions="count(*)",
        n_scored="count(error)",
        mape="avg(error)",
        rmse=rmse("actual", "predicted_value"),
    )


def with_alert(errors: DataFrame) -> DataFrame:
    """Replace the configured ``threshold_mape`` with the effective ``threshold``, and flag rows whose ``mape`` exceeds it."""
    flagged = add_columns(
        errors, threshold=THRESHOLD, is_alert=f"(mape > {THRESHOLD}) IS TRUE"
    )
    return flagged.drop("threshold_mape")


def compute_asset_alerts(
    ensemble_predictions: DataFrame, asset_configs: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute the MAPE of each active asset's ensemble predictions and flag the assets that exceed their threshold."""
    scored = with_errors(
        ensemble_predictions.withColumnRenamed("prediction", "predicted_value"),
        get_actual_closes(prices),
    )
    errors = aggregate(scored, ["symbol"], n_scored="count(error)", mape="avg(error)")
    asset_errors = asset_configs.select("symbol", "threshold_mape").join(
        errors, "symbol", "left"
    )
    return with_alert(asset_errors.fillna(0, ["n_scored"]))


def compute_errors_per_regime(predictions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the mean and median error per model and regime, using the regime known before the forecast day began."""
    daily = series_from_prices(prices.filter(IS_DAILY), ["instrument_id"])
    labelled = run_steps(daily, Regime(one_hot=False), Lags([1], ["regime"])).add(
        forecast_day=utc_date("date_time")
    )
    actuals = aggregate(
        labelled.result(),
        INSTRUMENT_DAY,
        actual="max_by(close, date_time)",
        regime="tinyint(min_by(coalesce(regime_lag1, 0), date_time))",
    )
    keys = ["model_name", "regime"]
    scored = (
        with_errors(predictions, actuals)
        .filter("error IS NOT NULL")
        .select("id", *keys, "error")
    )
    return with_exact_median(
        materialize(scored),
        keys,
        "error",
        "median_error",
        ["id"],
        n_scored="count(*)",
        mape="avg(error)",
    )


def estimate_error_quantiles(predictions: DataFrame, prices: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of each model's relative error across all instruments."""
    probabilities = ", ".join(map(str, ERROR_QUANTILES.values()))
    quantiles_expr = (
        f"percentile_approx(error, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return aggregate(
        with_errors(predictions, get_actual_closes(prices)).filter("error IS NOT NULL"),
        ["model_name"],
        n_scored="count(*)",
        **{name: f"{quantiles_expr}[{i}]" for i, name in enumerate(ERROR_QUANTILES)},
    )
