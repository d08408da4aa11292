"""Tests that feature rows are written only to the feature table, with no intermediate copies."""

from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from barloom.features.refresh import FeatureTable
from barloom.features.rolling import Lags
from barloom.plans.feature_plan import FeaturePlan
from barloom.schemas import FEED_BARS
from tests.helpers import column, make_feed_row, make_df, seed_january_store


def test_rebuild_and_refresh_each_write_features_once(spark, warehouse):
    seed_january_store(warehouse, [2, 3, 4, 5])
    features = FeatureTable(warehouse, "lags", FeaturePlan((Lags([1]),)))
    dataframe_cls = type(spark.range(0))

    with (
        patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as mock_parquet,
        patch.object(
            dataframe_cls,
            "checkpoint",
            autospec=True,
            side_effect=dataframe_cls.checkpoint,
        ) as mock_checkpoint,
    ):
        features.rebuild()
        features.sync(
            make_df(spark, FEED_BARS, [make_feed_row(1, "A", "2024-01-04", 9.0)])
        )

    materialized_dfs = [call.args[0]._df for call in mock_parquet.mock_calls] + [
        call.args[0] for call in mock_checkpoint.mock_calls
    ]
    assert sum("close_lag1" in df.columns for df in materialized_dfs) == 2
    assert column(features.read(), "close_lag1") == [None, 2, 3, 9]
