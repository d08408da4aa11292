"""Tests for feature step outputs, feature configuration and fitted steps."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from barloom.features import queries
from barloom.features.cleaning import CleanBars
from barloom.features.indicators import Indicators
from barloom.features.labels import HoldoutSplit
from barloom.features.rolling import Lags, Regime, RollingStats
from barloom.features.scaling import PrincipalComponents, Scale, series_name_expr
from barloom.features.shaping import HandleNulls, Difference, TrainingSequences
from barloom.features.sql import TREE_COLUMNS, TREE_FEATURES
from barloom.features.steps import series_from_prices
from barloom.models.mllib import FeatureStage
from barloom.plans.feature_plan import BRANCHES, FeaturePlan
from barloom.schemas import BAR_KEY, PRICE_DATA, SERIES_KEY
from tests.helpers import (
    assert_same_rows,
    at,
    bars,
    column,
    make_df,
    random_walk,
    records,
    run_sql,
    table,
)


def run(spark, step, **columns):
    days = [at("2024-01-01") + timedelta(days=n) for n in range(len(columns["close"]))]
    ddl = "name string, date_time timestamp, " + ", ".join(
        f"{name} double" for name in columns
    )
    df = make_df(
        spark, ddl, [("A", *values) for values in zip(days, *columns.values())]
    )
    return FeaturePlan((step,)).transform(df, ["name"])


@pytest.mark.parametrize(
    "step, inputs, output, expected",
    [
        (CleanBars(), {"close": [1, 2, 3, 4, 100]}, "close", [1, 2, 3, 4, 7]),
        (CleanBars(), {"close": [None, 1, float("nan"), 3]}, "close", [1, 1, 3]),
        (
            Indicators({"EMA": 3}),
            {"close": [1, 2, 3, 4]},
            "ema3",
            [None, None, 2.25, 3.125],
        ),
        (
            Indicators({"EMA": 3}),
            {"close": [None, 1, 2, None, 3]},
            "ema3",
            [None, None, None, None, 2.25],
        ),
        (Indicators({"RSI": 2}), {"close": [1, 2, 1]}, "rsi2", [None, 100, 100 / 3]),
        (
            Indicators({"ATR": 2}),
            {"high": [2, 4, 6], "low": [1, 2, 5], "close": [2, 3, 5]},
            "atr2",
            [0, 1.5, 2.25],
        ),
        (
            Indicators({"ATR": 1}),
            {"high": [2, 4, 6], "low": [1, 2, 5], "close": [2, 3, 5]},
            "atr1",
            [1, 2, 3],
        ),
        (
            Indicators(["OBV"]),
            {"close": [1, 1, 0.5], "volume": [10, 20, 5]},
            "obv",
            [10, 30, 25],
        ),
        (
            Indicators({"SMA": 2}, drop_na=True),
            {"close": [1, 3, None, 5, 7]},
            "sma2",
            [2, 6],
        ),
        (
            RollingStats([4], ["zscore"]),
            {"close": [9, 2, 2, 2, 2]},
            "close_z4",
            [None, None, None, -(3**-0.5), None],
        ),
        (
            RollingStats([4], ["kurt"], drop_na=True),
            {"close": [2, 2, 2, 2]},
            "close_kurt4",
            [-3],
        ),
        (RollingStats([2], ["skew"]), {"close": [1, 2]}, "close_skew2", [None, None]),
        (Lags([1], kind="pct"), {"close": [1, None, 2]}, "close_ret1", [None, 0, 1]),
        (Regime(1, 2), {"close": [10, 20, 20, 10]}, "regime", [0, 1, 0, -1]),
        (Regime(1, 2), {"close": [0.99, 1.01]}, "regime", [0, 0]),
        (Regime(1, 2, drop_na=True), {"close": [10, 20, 20, 10]}, "is_bear", [0, 1]),
        (Difference(diff_order=2), {"close": [1, 4, 9, 16]}, "close_diff2", [8, 12]),
        (HandleNulls("mean"), {"close": [1, None, 5]}, "close", [1, 3, 5]),
        (HandleNulls("bfill"), {"close": [None, 5, None]}, "close", [5, 5]),
        (
            Scale(feature_range=(-1, 1)),
            {"close": [1, None, 2, 5]},
            "close",
            [-1, None, -0.5, 1],
        ),
    ],
)
def test_step_returns_expected_values(spark, step, inputs, output, expected):
    assert column(run(spark, step, **inputs), output) == pytest.approx(expected)


def test_sequences_exclude_last_row_and_optionally_keep_nulls(spark):
    def build_samples(**params):
        return column(
            run(
                spark,
                TrainingSequences(2, scaler=None, **params),
                close=[1, 2, None, 4, 5],
            ),
            "sample_values",
        )

    assert build_samples() == [[[1], [2]]]
    assert build_samples(keep_na=True) == [[[1], [2]], [[2], [None]], [[None], [4]]]


def test_clean_bars_localizes_naive_timestamps_and_preserves_other_columns(spark):
    ddl = "name string, date_time timestamp_ntz, note string, close int"
    df = make_df(
        spark, ddl, [("A", datetime(2024, 7, 1), "kept", 3), ("A", None, "no time", 4)]
    )
    cleaned_df = FeaturePlan((CleanBars(tz="America/New_York"),)).transform(
        df, ["name"]
    )
    assert records(cleaned_df) == [
        {"name": "A", "date_time": at("2024-07-01 04:00"), "note": "kept", "close": 3.0}
    ]


def test_step_error_names_missing_column(spark):
    with pytest.raises(ValueError, match="high"):
        run(spark, Indicators(["ATR"]), close=[1])


@pytest.mark.parametrize(
    "tag, steps, complaint",
    [
        ("svr", "[]", "model tag"),
        ("rf", "[{name: smooth}]", "Unknown steps"),
        ("rf", "[{name: core}, {name: core, when: [rf]}]", "Repeated"),
        ("rf", "[{name: branch}, {name: rf_branch}]", "Repeated"),
        ("rf", "[{name: core, when: rf}]", "list of model tags"),
        ("rf", "[{name: core, params: {window: 0}}]", "cleaning window"),
        ("rf", "[{name: core, params: {windwo: 5}}]", "Bad parameters"),
        (
            "rf",
            "[{name: tech_indicators, params: {indicators: [TEMA]}}]",
            "Unknown indicators",
        ),
        (
            "rf",
            "[{name: rolling_stats, params: {stats: [mode]}}]",
            "Unknown statistics",
        ),
        ("rf", "[{name: lag_features, params: {kind: log}}]", "lag kind"),
        ("rf", "[{name: regime, params: {short_win: 60}}]", "long window"),
        ("rf", "core", "list of mappings"),
    ],
)
def test_rejects_invalid_config_without_spark_session(tmp_path, tag, steps, complaint):
    config_path = tmp_path / "features.yaml"
    config_path.write_text(f"steps: {steps}")
    with pytest.raises(ValueError, match=complaint):
        queries.configured_features(None, "nowhere", tag, config_path)


@pytest.mark.parametrize("tag", BRANCHES)
def test_plan_round_trips_through_json(tag):
    plan_json = FeaturePlan.load(tag).to_json()
    assert FeaturePlan.from_json(plan_json).to_json() == plan_json


def test_saved_fit_transforms_new_bars_consistently_with_training(spark):
    rows = bars(random_walk(50, seed=1)) + bars(
        random_walk(50, seed=2), instrument_id=2
    )
    steps = HoldoutSplit(10), Scale("standard"), PrincipalComponents(2)
    fitted, (scaler_df, pca_df) = FeaturePlan(steps).fit(
        series_from_prices(make_df(spark, PRICE_DATA, rows)), "fit"
    )

    new_series = series_from_prices(make_df(spark, PRICE_DATA, rows[40:50] + rows[90:]))
    fit_mapping_df = new_series.totals(
        fit_id="'fit'", fit_series=series_name_expr(SERIES_KEY)
    )
    transformed = FeaturePlan.from_json(FeaturePlan(steps).to_json()).reapply(
        new_series, fit_mapping_df, scaler_df.union(pca_df)
    )

    assert_same_rows(
        transformed.feature_rows(), fitted.keep("NOT is_train").feature_rows()
    )


def test_pca_without_training_rows_returns_no_rows(spark):
    series = series_from_prices(make_df(spark, PRICE_DATA, bars([1, 2, 3])))
    assert (
        FeaturePlan((HoldoutSplit(), Scale(), PrincipalComponents(2)))
        .apply(series)
        .feature_rows()
        .count()
        == 0
    )


def test_principal_components_match_numpy(spark, data_dir):
    pdf = (
        run_sql(data_dir, TREE_FEATURES)
        .to_pandas()
        .sort_values(list(BAR_KEY))
        .set_index(list(SERIES_KEY))
    )
    pdf["is_train"] = pdf.groupby(level=[0, 1]).cumcount(ascending=False) >= 60
    pdf = pdf[pdf["is_train"].groupby(level=[0, 1]).transform("any")]
    values = pdf[list(TREE_COLUMNS)]
    train_groups = values.where(pdf["is_train"]).groupby(level=[0, 1])
    train_range = train_groups.transform("max") - train_groups.transform("min")
    scaled = (
        (values - train_groups.transform("min"))
        / train_range.where(train_range >= 1e-8, 1)
    ).to_numpy()
    components = np.linalg.eigh(np.cov(scaled[pdf["is_train"]].T))[1][:, :-6:-1]
    components *= np.sign(components[np.abs(components).argmax(axis=0), range(5)])

    result = table(queries.pca(spark, data_dir)).to_pandas().sort_values(list(BAR_KEY))

    assert list(result["is_train"]) == list(pdf["is_train"])
    expected = (scaled - scaled[pdf["is_train"]].mean(axis=0)) @ components
    np.testing.assert_allclose(
        result[[f"pc{n}" for n in range(1, 6)]], expected, rtol=1e-7, atol=1e-7
    )


def test_plan_round_trips_through_saved_mllib_pipeline(spark, tmp_path):
    prices_df = make_df(spark, PRICE_DATA, bars(random_walk(40, seed=3))).drop(
        "feed_id"
    )
    stages = [
        FeatureStage(FeaturePlan((CleanBars(), Lags([1, 2], drop_na=True)))),
        VectorAssembler(inputCols=["close_lag1", "close_lag2"], outputCol="features"),
        LinearRegression(labelCol="close"),
    ]
    model = Pipeline(stages=stages).fit(prices_df)
    model.save(str(tmp_path / "model"))

    reloaded = PipelineModel.load(str(tmp_path / "model"))

    assert_same_rows(
        reloaded.transform(prices_df).drop("features"),
        model.transform(prices_df).drop("features"),
        0,
        0,
    )
