"""Queries that replay an input table through a streaming job and return the final result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.market.store import read_stored_bars
from barloom.schemas import (
    FEED_BARS,
    FORECAST_REQUESTS,
    FORECASTS,
    LATEST_INDICATORS,
    LATEST_PRICES,
    MODEL_ALERTS,
    PARTITION,
    PREDICTIONS,
    SESSION_GAPS,
    TableSpec,
)
from barloom.sources.tables import read_landed_feed, read_table
from barloom.sources.warehouse import Warehouse
from barloom.streaming import forecasts
from barloom.streaming.runner import Landing


def _replay(
    spark: SparkSession,
    data_dir: str,
    source: TableSpec,
    start_job: Callable[[Warehouse, Landing], StreamingQuery],
) -> Warehouse:
    """Replay all of ``source`` through a streaming job and return the resulting warehouse working copy."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    source_df = (
        read_landed_feed(spark, data_dir)
        if source is FEED_BARS
        else read_table(spark, data_dir, source)
    )
    start_job(warehouse, Landing.replaying(source_df)).awaitTermination()
    return warehouse


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request in a stream of forecast requests."""
    return _replay(spark, data_dir, FORECAST_REQUESTS, forecasts.start_forecasts).read(
        FORECASTS
    )


def stream_mape_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's running MAPE per instrument, flagged where it exceeds the asset's threshold."""
    return _replay(spark, data_dir, PREDICTIONS, forecasts.start_error_watch).read(
        MODEL_ALERTS
    )
