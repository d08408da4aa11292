"""Tests that streaming jobs produce the same tables regardless of batching, arrival order, and restarts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from barloom.market.sql import PRICE_SYNC
from barloom.schemas import (
    FEED_BARS,
    FORECAST_REQUESTS,
    FORECASTS,
    MODEL_ALERTS,
    PREDICTIONS,
    PRICE_DATA,
)
from barloom.sources.warehouse import Warehouse
from barloom.streaming import forecasts, queries
from barloom.streaming.runner import Landing
from tests.helpers import (
    bars,
    make_df,
    collect_as_dict,
    records,
    stopping_before_write,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes any given rows to the landing zone and runs a job over all available input."""

    def write_and_run(start_job, warehouse, rows=(), spec=FEED_BARS):
        if rows:
            make_df(spark, spec, rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path)
            )
        start_job(warehouse, Landing(str(tmp_path))).awaitTermination()

    return write_and_run


def test_forecasts_are_written_exactly_once_after_failure_and_retry(
    spark, odd_dir, arrive
):
    warehouse = Warehouse.working_copy(spark, odd_dir)
    valid_request = (1, "flat", "2025-03-12")
    invalid_request = (2, "flat", "soon")
    with stopping_before_write(FORECASTS):
        arrive(
            forecasts.start_forecasts,
            warehouse,
            [valid_request, valid_request],
            FORECAST_REQUESTS,
        )
    arrive(
        forecasts.start_forecasts,
        warehouse,
        [valid_request, invalid_request],
        FORECAST_REQUESTS,
    )
    assert collect_as_dict(warehouse.read(FORECASTS), "request_id", "status") == {
        1: "ok",
        2: "bad_date",
    }


def test_newer_prediction_clears_alert_and_stale_prediction_is_ignored(
    spark, warehouse, arrive
):
    warehouse.table(PRICE_DATA).replace(make_df(spark, PRICE_DATA, bars([100])))
    alerts = []
    for prediction_id, value in [(1, 200.0), (3, 101.0), (2, 300.0)]:
        prediction = prediction_id, 1, datetime(2024, 1, 2), value, "lr"
        arrive(forecasts.start_error_watch, warehouse, [prediction], PREDICTIONS)
        alerts.append(warehouse.read(MODEL_ALERTS).first().is_alert)
    assert alerts == [True, False, False]
