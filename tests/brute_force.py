"""Reference implementations of training examples and least squares fits, computed without Spark."""

import numpy as np

from barloom.features.sql import STORED_BARS, tree_features_sql
from barloom.schemas import BAR_VALUES
from tests.helpers import run_sql

# Bars loaded by the bundled training configs, and their tree features.
LOADED = f"""
    FROM ({STORED_BARS}) WHERE bar_interval = '1d'
    AND epoch(date_time) >= (SELECT epoch(max(date_time)) - 730 * 86400 FROM price_data WHERE bar_interval = '1d')"""
FEATURES = tree_features_sql(LOADED, "instrument_id")
# Tree features over the full daily history.
DAILY_FEATURES = tree_features_sql(
    f"FROM ({STORED_BARS}) WHERE bar_interval = '1d'", "instrument_id"
)


def labelled(data_dir, query, keys="instrument_id"):
    """Return the query's rows with the next close as ``target`` and the number of subsequent rows as ``later``."""
    window = f"OVER (PARTITION BY {keys} ORDER BY date_time DESC)"
    columns = f"""* REPLACE (coalesce(volume, 0) AS volume), lag(close) {window} AS target,
        row_number() {window} - 1 AS later"""
    return run_sql(
        data_dir,
        f"SELECT {columns} FROM ({query}) QUALIFY later > 0 ORDER BY {keys}, date_time",
    ).to_pandas()


def fit_least_squares(examples):
    """Fit ordinary least squares. Return a predict function and whether the solution is unique (full rank)."""
    features = examples[list(BAR_VALUES)].to_numpy(float)
    mean = features.mean(axis=0)
    scale = np.maximum(np.abs(features).max(axis=0), 1e-9)
    design_matrix = np.c_[np.ones(len(features)), (features - mean) / scale]
    weights, _, rank, _ = np.linalg.lstsq(
        design_matrix, examples["target"], rcond=1e-12
    )
    return (
        lambda rows: weights[0]
        + (rows[list(BAR_VALUES)].to_numpy(float) - mean) / scale @ weights[1:],
        rank == 6,
    )


def fit_scaled_ridge(features, targets, l2_penalty):
    """Fit ridge regression on min-max scaled features. Return a predict function, the intercept and the weights."""
    features = np.asarray(features, float)
    targets = np.asarray(targets, float)
    minimum = features.min(axis=0)
    scale = np.where(np.ptp(features, axis=0) < 1e-8, 1, np.ptp(features, axis=0))
    mean = ((features - minimum) / scale).mean(axis=0)
    centred = (features - minimum) / scale - mean
    weights = np.linalg.solve(
        centred.T @ centred + l2_penalty * np.eye(len(scale)),
        centred.T @ (targets - targets.mean()),
    )
    intercept = targets.mean() - mean @ weights
    return (
        lambda rows: intercept + (np.asarray(rows, float) - minimum) / scale @ weights,
        intercept,
        weights,
    )


def rmse(actual, predicted):
    return np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2))


def mape(actual, predicted):
    return np.mean(
        np.abs(np.asarray(actual) - np.asarray(predicted))
        / np.maximum(np.abs(actual), 2.0**-52)
    )
