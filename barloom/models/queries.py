"""Training jobs that read a directory of input tables. Each writes its models and run records to a new warehouse."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barloom.features.steps import series_from_prices
from barloom.functions.columns import add_columns
from barloom.functions.intervals import IS_DAILY
from barloom.models import arima, file_models, tuning
from barloom.plans.feature_plan import FeaturePlan
from barloom.plans.tuning_plan import TuningPlan
from barloom.schemas import PRICE_DATA, PRICE_FILES
from barloom.sources.configs import bundled_config_path
from barloom.sources.csv_files import PriceFiles
from barloom.sources.tables import read_table
from barloom.sources.warehouse import Warehouse


def _read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICE_DATA).filter(IS_DAILY)


# One model per instrument


def tune_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a ridge regression per instrument over two feature sets and five penalties.

    Returns each candidate's validation error and the best candidate's holdout error.
    """
    plan = TuningPlan.load(bundled_config_path("tune_models"))
    trials = tuning.tune(
        Warehouse.empty(spark), read_table(spark, data_dir, PRICE_DATA), plan
    ).trials
    return add_columns(
        trials, penalty="double(get_json_object(params, '$.alpha'))"
    ).select(
        "instrument_id",
        "candidate",
        "n_inputs",
        "penalty",
        "n_train",
        "rmse_val",
        "is_best",
        "rmse_holdout",
    )


# One model per file


def train_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on each CSV file's numeric columns, and return its input weights and holdout error."""
    files = PriceFiles.unpack(read_table(spark, data_dir, PRICE_FILES))
    plan = file_models.FilePlan.load(bundled_config_path("train_csv_files"))
    return file_models.get_input_weights(
        file_models.train_on_files(Warehouse.empty(spark), files, plan)
    )


# One model per series


def train_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARMA(2, 1) to each series' log returns, and return the model, holdout error and next-close forecast."""
    return arima.fit_arima(series_from_prices(read_table(spark, data_dir, PRICE_DATA)))


# One model for all instruments
