"""Reports on stored predictions, run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.models.registry import Registry
from barloom.monitoring import blending, errors, predictions
from barloom.schemas import (
    ASSET_CONFIGS,
    INSTRUMENTS,
    MODEL_VERSIONS,
    PREDICTIONS,
    PRICE_DATA,
)
from barloom.serving.routing import active_entries
from barloom.sources.tables import read_table
from barloom.sources.warehouse import Warehouse


def _read_current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.get_current_predictions(read_table(spark, data_dir, PREDICTIONS))


def _read_predictions_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_current_predictions(spark, data_dir), read_table(
        spark, data_dir, PRICE_DATA
    )


# Alignment and ensembling


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction per instrument and model, even if its value is null."""
    return predictions.get_latest_predictions(read_table(spark, data_dir, PREDICTIONS))


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily bars to the standard models' predictions for the same day, with one column per model."""
    stored_predictions = read_table(spark, data_dir, PREDICTIONS)
    return predictions.align_with_bars(
        stored_predictions, read_table(spark, data_dir, PRICE_DATA)
    )


def ensemble_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median of all models' predictions per instrument and day."""
    return predictions.combine_all_models(_read_current_predictions(spark, data_dir))


def ensemble_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear meta model per instrument on its linear and forest predictions, and score every forecast day."""
    return blending.stack_models(
        Warehouse.empty(spark),
        *_read_predictions_and_prices(spark, data_dir),
        tags=("lr", "rf"),
    )


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the per-instrument blend weights that best match the actual closes."""
    return blending.fit_blend_weights(*_read_predictions_and_prices(spark, data_dir))


# Error metrics


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAPE and RMSE of the stored predictions per instrument and model."""
    return errors.compute_errors_per_model(
        *_read_predictions_and_prices(spark, data_dir)
    )


def errors_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's errors in bull, bear and sideways markets."""
    return errors.compute_errors_per_regime(
        *_read_predictions_and_prices(spark, data_dir)
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each model's relative error."""
    return errors.estimate_error_quantiles(
        *_read_predictions_and_prices(spark, data_dir)
    )
