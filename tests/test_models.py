"""Tests for model fitting against NumPy, model invariants and synthetic data with known patterns."""

from dataclasses import replace

import numpy as np
import pytest
from barloom.features.sql import CLEAN_BARS
from barloom.functions.columns import add_columns
from barloom.models import queries
from barloom.models.arima import fit_arima
from barloom.models.scoring import predict
from barloom.schemas import (
    ASSET_CONFIGS,
    INSTRUMENTS,
    MODEL_VERSIONS,
    PRICE_DATA,
    SHARED_RUNS,
)
from barloom.session import GROUP_ROWS
from barloom.sources.tables import read_table
from tests.brute_force import labelled, mape
from tests.helpers import (
    at,
    bars,
    column,
    make_df,
    collect_as_dict,
    random_walk,
    records,
    table,
)


def test_shared_forest_is_scored_across_tasks_and_linear_models_bypass_python(
    spark, tune
):
    tune(GROUP_ROWS, 500)
    stump = [
        (0, 0, "x", 0.5, 1, 2, None),
        (0, 1, None, None, None, None, -1.0),
        (0, 2, None, None, None, None, 1.0),
    ]
    versions = [
        ("f", 1, [], "forest", "raw", 0.0, [], stump),
        ("l", 1, [], "linear", "raw", 5.0, [("x", 2.0)], []),
    ]
    models_df = add_columns(
        make_df(spark, MODEL_VERSIONS, versions), input_names="array('x')"
    )
    inputs_df = spark.range(30_000).selectExpr(
        "id", "substr('fl?', id % 3 + 1, 1) model_name", "array(id % 2D) inputs"
    )

    scored_pdf = (
        predict(inputs_df, models_df, ["model_name"], ["id"])
        .selectExpr("*", "spark_partition_id() task")
        .toPandas()
    )

    predictions_by_model = (
        scored_pdf.fillna(0).groupby("model_name")["prediction"].agg(set).to_dict()
    )
    assert len(scored_pdf) == 30_000 and predictions_by_model == {
        "f": {-1, 1},
        "l": {5, 7},
        "?": {0},
    }
    tasks_by_model = scored_pdf.groupby("model_name")["task"].agg(set)
    assert (
        len(tasks_by_model["f"]) > 4 and not tasks_by_model["f"] & tasks_by_model["l"]
    )


def make_zigzag_prices(spark, n_instruments, length):
    """Build price series whose closes alternate up and down, at widely different price levels."""
    multipliers = 1 + 0.05 * (np.arange(length) % 2)
    series = (
        bars(multipliers * random_walk(length, n) ** 0.1 * 10 ** (2 + n % 4), n)
        for n in range(1, n_instruments + 1)
    )
    return make_df(spark, PRICE_DATA, [row for rows in series for row in rows])


def holdout_mape(warehouse):
    return collect_as_dict(warehouse.read(SHARED_RUNS), "split_name", "mape")["holdout"]
