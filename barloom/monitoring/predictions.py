"""Deduplicated stored predictions and the actual closes they are evaluated against.

Reruns are deduplicated before the first shuffle, after which an instrument has at most one row per day and model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate, literal, string_literals
from barloom.functions.intervals import IS_DAILY
from barloom.functions.numbers import finite_or_null, relative_error
from barloom.functions.times import utc_date
from barloom.operators.ranking import last_per_key
from barloom.serving.ensembles import Ensembles

# Tags of the standard base models: linear regression, random forest and boosted trees.
STANDARD_TAGS = ("lr", "rf", "xgb")

INSTRUMENT_DAY = ["instrument_id", "forecast_day"]
INSTRUMENT_MODEL = ["instrument_id", "model_name"]


def _with_forecast_day(predictions: DataFrame) -> DataFrame:
    return predictions.filter("instrument_id IS NOT NULL").selectExpr(
        *INSTRUMENT_MODEL,
        "date(forecast_date) AS forecast_day",
        "id",
        f"{finite_or_null('predicted_value')} AS predicted_value",
        "confidence",
    )


def get_current_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate to the last written prediction per instrument, day and model. Non-finite values become null."""
    return last_per_key(
        _with_forecast_day(predictions), [*INSTRUMENT_DAY, "model_name"], ["id"]
    )


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the current prediction for the latest forecast day of each instrument and model."""
    return last_per_key(
        _with_forecast_day(predictions), INSTRUMENT_MODEL, ["forecast_day", "id"]
    )


def get_daily_bars(prices: DataFrame) -> DataFrame:
    """Return the daily bars with their UTC date as ``forecast_day``."""
    return add_columns(prices.filter(IS_DAILY), forecast_day=utc_date("date_time"))


def get_actual_closes(prices: DataFrame) -> DataFrame:
    """Return the close of the last daily bar per instrument and UTC day as ``actual``."""
    return aggregate(
        get_daily_bars(prices),
        INSTRUMENT_DAY,
        actual="max_by(double(close), date_time)",
    )


def with_errors(current_predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left join ``actuals`` and add the relative ``error``, which is null if either value is missing."""
    return add_columns(
        current_predictions.join(actuals, INSTRUMENT_DAY, "left"),
        error=relative_error("actual", "predicted_value"),
    )


def by_model(current_predictions: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Pivot to one column per tag, with one row per instrument and day on which any of the tags has a prediction."""
    pivot_exprs = {
        tag: f"max(IF(model_name = {literal(tag)}, predicted_value, NULL))"
        for tag in tags
    }
    return aggregate(
        current_predictions.filter(f"model_name IN ({string_literals(tags)})"),
        INSTRUMENT_DAY,
        **pivot_exprs,
    )


def align_with_bars(
    predictions: DataFrame, prices: DataFrame, tags: Sequence[str] = STANDARD_TAGS
) -> DataFrame:
    """Return all daily bars of the instruments that have predictions, with each tag's current value for that day."""
    bars = get_daily_bars(prices).join(
        predictions.select("instrument_id").distinct(), "instrument_id", "left_semi"
    )
    aligned = bars.join(
        by_model(get_current_predictions(predictions), tags), INSTRUMENT_DAY, "left"
    )
    return aligned.select("instrument_id", "date_time", "close", *tags)


def combine_all_models(current_predictions: DataFrame) -> DataFrame:
    """Compute the count, mean and exact median of the models' predictions per instrument and day."""
    return aggregate(
        current_predictions,
        INSTRUMENT_DAY,
        n_models="count(predicted_value)",
        mean_value="avg(predicted_value)",
        median_value="median(predicted_value)",
    )


def combine_by_strategy(
    current_predictions: DataFrame, ensembles: Ensembles, instruments: DataFrame
) -> DataFrame:
    """Combine each served instrument's base model values into a daily ``prediction`` using its ensemble strategy."""
    scores_expr = "collect_list(struct(model_name AS tag, predicted_value AS value))"
    scores = aggregate(current_predictions, INSTRUMENT_DAY, scores=scores_expr)
    served = scores.join(ensembles.assets_of(instruments), "instrument_id")
    return ensembles.combine(served, INSTRUMENT_DAY).filter(
        "arrays_overlap(scores.tag, tags)"
    )
