"""Tests that bars are partitioned by series once and the much wider feature rows are never reshuffled."""

import re
from contextlib import contextmanager
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from barloom.features.labels import HoldoutSplit
from barloom.features.steps import run_steps, series_from_prices
from barloom.models.tuning import tune as search
from barloom.plans.tuning_plan import TuningPlan
from barloom.schemas import PRICE_DATA
from barloom.session import GROUP_ROWS, checkpoint_partitioned
from barloom.sources.configs import bundled_config_path
from tests.helpers import bars, make_df, physical_plan, records


@pytest.fixture
def prices(spark):
    """Yield enough bars for two partitions, with automatic broadcast joins disabled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield make_df(
        spark,
        PRICE_DATA,
        bars(range(100, 1300)) + bars(range(200, 1100), instrument_id=2),
    )
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@contextmanager
def never_shuffling(spark, columns):
    """Assert that no Parquet write or checkpoint in the block shuffles a column matching the `columns` regex."""
    df_class = type(spark.range(0))
    with (
        patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as writes,
        patch.object(
            df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
        ) as checkpoints,
    ):
        yield
    for df in [call.args[0]._df for call in writes.mock_calls] + [
        call.args[0] for call in checkpoints.mock_calls
    ]:
        assert not re.findall(
            rf"\) Exchange\nInput .*\b(?:{columns})#", physical_plan(df)
        )


def test_checkpoint_preserves_partitioning_and_session_config(spark):
    df = checkpoint_partitioned(
        spark.range(9)
        .selectExpr("id", "current_timezone() AS zone")
        .repartition(3, "id")
    )

    assert (
        df.sparkSession is spark
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )
    assert sorted(df.collect()) == [
        (n, spark.conf.get("spark.sql.session.timeZone")) for n in range(9)
    ]
    assert ") Exchange\n" not in physical_plan(df.groupBy("id").count())


def test_validation_rows_are_not_shuffled_per_candidate(spark, warehouse, prices):
    with never_shuffling(spark, r"rsi14|inputs#.*candidate|candidate#.*\binputs"):
        run = search(
            warehouse, prices, TuningPlan.load(bundled_config_path("tune_models"))
        )
    assert run.trials.filter("rmse_val > 0").count() == 2 * 10


def test_holdout_split_of_filtered_long_series_does_not_shuffle(spark, tune):
    tune(GROUP_ROWS, 40)
    series = series_from_prices(
        make_df(
            spark, PRICE_DATA, bars(range(1, 201)) + bars(range(1, 31), instrument_id=2)
        )
    )
    # The holdout range spans a segment whose rows have all been filtered out.
    filtered_series = series.looking(back=3).keep(
        "close % 2 = 0 AND close NOT BETWEEN 115 AND 190"
    )

    split_df = (
        run_steps(filtered_series, HoldoutSplit(10)).add(number="_position").result()
    )

    assert ") Exchange\n" not in physical_plan(split_df)
    actual = [
        (row["number"], row["is_train"])
        for row in records(split_df, "instrument_id", "date_time")
    ]
    assert actual == [
        (number, number <= length - 10)
        for length in (62, 15)
        for number in range(1, length + 1)
    ]
