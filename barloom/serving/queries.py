"""Serving jobs that run on a directory of input tables. Jobs that write use a working copy."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barloom.features.steps import series_from_prices
from barloom.functions.columns import literal
from barloom.functions.intervals import IS_DAILY
from barloom.market.instruments import with_instrument_id
from barloom.models.registry import Registry, set_alias
from barloom.plans.feature_plan import FeaturePlan
from barloom.schemas import (
    ASSET_CONFIGS,
    FORECAST_REQUESTS,
    INSTRUMENTS,
    MODEL_VERSIONS,
    PRICE_DATA,
    PRICE_FILES,
)
from barloom.serving import history, promotion, routing
from barloom.session import materialize, run_concurrently
from barloom.sources.configs import bundled_config_path
from barloom.sources.csv_files import PriceFiles
from barloom.sources.tables import read_landed_feed, read_table
from barloom.sources.warehouse import Warehouse


def route_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the serving configuration and report which entry is active for each symbol."""
    return routing.entry_statuses(read_table(spark, data_dir, ASSET_CONFIGS))


def resolve_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each model URI in the serving configuration to a registered version, or null if none matches."""
    addresses = routing.model_addresses(read_table(spark, data_dir, ASSET_CONFIGS))
    resolved = Registry(read_table(spark, data_dir, MODEL_VERSIONS)).resolve(addresses)
    return resolved.select("entry_id", "slot", "model_name", "model_version")


def promote_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staged model version with the production version and promote it if its error is lower."""
    return promotion.promote(Warehouse.working_copy(spark, data_dir))
