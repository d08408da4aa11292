"""An ARMA model of each series' log returns, which is an ARIMA(p, 1, q) model of its log price.

Fitting uses the two-stage regression of Hannan and Rissanen (1982): a long autoregression estimates the residuals,
and the return is then regressed on its own lags and the lagged residuals. Both stages are grouped least squares, so
a series of any length is fitted in parallel, whereas maximum likelihood would scan it sequentially in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.features.cleaning import CleanBars
from barloom.features.labels import HOLDOUT_ROWS, NextCloseLabel, Split
from barloom.features.shaping import Difference
from barloom.features.steps import validate_counts, run_steps
from barloom.functions.columns import add_columns, aggregate
from barloom.functions.numbers import finite_or_null, mape
from barloom.operators.least_squares import fit_least_squares, fitted_value_expr
from barloom.operators.series import SeriesFrame
from barloom.operators.skew import salted_join
from barloom.session import checkpoint, materialize

# Minimum number of training rows a series needs per coefficient of the long autoregression.
ROWS_PER_COEFFICIENT = 4


def fit_arima(
    series: SeriesFrame,
    p: int = 2,
    q: int = 1,
    long_order: int = 8,
    holdout_rows: int = HOLDOUT_ROWS,
) -> DataFrame:
    """Fit each series with enough returns, and return its model, one-step holdout errors and next-close forecast.

    ``ar`` and ``ma`` hold the coefficients starting at lag 1, and ``sigma`` is the residual standard deviation.
    ``mape_naive`` is the error of a no-change baseline. ``forecast`` is null if a recent close is not positive,
    because its log return is undefined.
    """
    validate_counts([p, q], "An ARMA order", least=0)
    validate_counts([p + q, long_order - p], "p + q, and long_order - p,")
    keys, n_lags = series.keys, long_order + q
    steps = (
        CleanBars(),
        Difference(use_log=True, drop_na=False),
        NextCloseLabel("next_close"),
        Split(holdout_rows),
    )
    reserved = series.with_features(["close"]).reserve(
        sum(step.back for step in steps) + n_lags, ahead=2
    )
    returns = run_steps(reserved, *steps).looking(back=n_lags, ahead=1)

    # On each row, r0 is the latest return, r1 the previous one, and so on; the target is the next return.
    lag_cols = [f"r{lag}" for lag in range(n_lags)]
    lagged = returns.add(
        target=f"lead(close_diff1) {returns.over()}",
        **{
            name: f"lag(close_diff1, {lag}) {returns.over()}"
            for lag, name in enumerate(lag_cols)
        },
    )
    selected_cols = ["split_name", "close", "next_close", "target", *lag_cols]
    features_df = checkpoint(lagged.keep_complete(lag_cols).feature_rows(selected_cols))
    train_filter = "split_name = 'train' AND target IS NOT NULL"

    long_ar_fits = fit_least_squares(
        features_df.filter(train_filter), keys, lag_cols[:long_order], "target"
    )
    has_enough_rows = f"n_rows >= {ROWS_PER_COEFFICIENT * (long_order + 1)}"
    valid_fits = long_ar_fits.filter(has_enough_rows).select(
        *keys, "intercept", "coefficients"
    )
    residuals = {
        f"e{i}": f"r{i} - ({fitted_value_expr(lag_cols[i + 1 : i + 1 + long_order])})"
        for i in range(q)
    }
    residuals_df = add_columns(
        salted_join(features_df, valid_fits, keys, ["date_time"]), **residuals
    )
    examples = checkpoint(residuals_df.drop("intercept", "coefficients", *lag_cols[p:]))

    input_cols = [*lag_cols[:p], *residuals]
    fits = materialize(
        fit_least_squares(examples.filter(train_filter), keys, input_cols, "target")
    )
    scoring_df = examples.filter("split_name IS NULL OR split_name = 'holdout'").join(
        fits, list(keys)
    )
    forecasts = aggregate(
        add_columns(
            scoring_df,
            prediction=finite_or_null(f"close * exp({fitted_value_expr(input_cols)})"),
        ),
        keys,
        mape_holdout=mape("next_close", "prediction"),
        mape_naive=mape("next_close", "close"),
        last_bar_time="max(IF(split_name IS NULL, date_time, NULL))",
        forecast="max(IF(split_name IS NULL, prediction, NULL))",
    )
    models = fits.selectExpr(
        *keys,
        "n_rows AS n_train",
        "intercept",
        f"slice(coefficients, 1, {p}) AS ar",
        f"slice(coefficients, {p + 1}, {q}) AS ma",
        "rmse AS sigma",
    )
    return models.join(forecasts, list(keys), "left")
