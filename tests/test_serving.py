"""Tests for the model registry, the training-to-serving workflow, and serving outputs."""

import numpy as np
import pytest

from barloom.models.registry import Registry, register_models, set_alias
from barloom.schemas import (
    ASSET_CONFIGS,
    FEED_BARS,
    FORECAST_REQUESTS,
    INSTRUMENTS,
    MODEL_ALIASES,
    MODEL_VERSIONS,
    PREDICTIONS,
    PRICE_DATA,
)
from barloom.serving import queries
from barloom.serving.promotion import promote
from barloom.serving.routing import entry_statuses
from barloom.sources.configs import read_serving_config, bundled_config_path
from barloom.sources.warehouse import Warehouse
from tests.brute_force import labelled
from tests.helpers import (
    make_df,
    seed_january_store,
    collect_as_dict,
    records,
    stopping_before_write,
    table,
)


def test_set_alias_ignores_unregistered_versions_and_preserves_old_versions(
    spark, odd_dir
):
    warehouse = Warehouse.working_copy(spark, odd_dir)
    model_uris = make_df(
        spark,
        "uri string",
        [("models:/lr",), ("models:/lr@1",), ("models:/lr@Staging",)],
    )

    def resolve_versions():
        return [
            row["model_version"]
            for row in records(Registry.open(warehouse).resolve(model_uris), "uri")
        ]

    registered = register_models(
        warehouse,
        make_df(spark, MODEL_VERSIONS, [{"model_name": "lr", "estimator": "linear"}]),
    )
    assert resolve_versions() == [1, 1, 2]
    set_alias(warehouse, registered)
    set_alias(warehouse, make_df(spark, MODEL_VERSIONS, [("lr", 4)]))
    assert resolve_versions() == [3, 1, 2]


def test_serving_config_preserves_model_order(spark):
    configs = read_serving_config(spark, bundled_config_path("serving"))
    tags = collect_as_dict(
        configs.selectExpr("symbol", "base_models.tag"), "symbol", "tag"
    )
    assert tags == {"ACME": ["lr", "rf"], "GLOBEX": ["xgb"]}
    assert collect_as_dict(entry_statuses(configs), "strategy", "status") == {
        "mean": "active",
        "single": "active",
    }


def serve_shifted_closes(warehouse, offsets_by_model):
    """Register models whose Production and Staging versions predict close plus an offset; serve A with the first."""
    versions = [
        (name, version, [alias], "linear", "raw", offset, [("close", 1.0)], [])
        for name, offsets in offsets_by_model.items()
        for version, alias, offset in zip((1, 2), ("Production", "Staging"), offsets)
    ]
    asset_config = (
        1,
        "a",
        [(name, f"models:/{name}") for name in offsets_by_model if name != "unused"],
        "single",
    )
    warehouse.table(MODEL_VERSIONS).replace(
        make_df(warehouse.spark, MODEL_VERSIONS, versions)
    )
    warehouse.table(ASSET_CONFIGS).replace(
        make_df(warehouse.spark, ASSET_CONFIGS, [asset_config])
    )


def test_promote_selects_only_better_versions_and_is_idempotent(warehouse):
    seed_january_store(warehouse, days=[2, 3, 4])
    serve_shifted_closes(
        warehouse, {"better": [0.0, 1.0], "equal": [0.0, 2.0], "unused": [0.0, 1.0]}
    )
    with stopping_before_write(MODEL_ALIASES):
        promote(warehouse)

    better, equal, unused = (
        tuple(row.values())[3:] for row in records(promote(warehouse), "model_name")
    )

    assert (better, equal[-1], unused) == (
        (2, pytest.approx(7 / 24), 0, True),
        False,
        (0, None, None, False),
    )
    assert not any(row.promoted for row in promote(warehouse).collect())
    production = Registry.open(warehouse).aliased("Production")
    assert collect_as_dict(production, "model_name", "model_version") == {
        "better": 2,
        "equal": 1,
        "unused": 1,
    }
