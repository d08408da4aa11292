"""Feature queries, run on every series in a directory of input tables. Window sizes are in bars, not days."""

from __future__ import annotations

import uuid
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barloom.features.cleaning import (
    FILL_METHODS,
    CleanBars,
    build_cleaning_report,
    impute,
)
from barloom.features.indicators import DEFAULT_WINDOWS, Indicators
from barloom.features.labels import (
    VALIDATION_ROWS,
    HoldoutSplit,
    NextCloseLabel,
    Split,
    summarize_labelled_rows,
)
from barloom.features.refresh import FeatureTable, PendingSync
from barloom.features.rolling import Lags, Regime, RollingStats
from barloom.features.scaling import PrincipalComponents, Scale
from barloom.features.shaping import DowncastFeatures
from barloom.features.steps import Step, run_steps, series_from_prices
from barloom.market.feed import get_latest_delivered_bars
from barloom.market.instruments import with_ticker
from barloom.operators.series import SeriesFrame
from barloom.plans.feature_plan import FeaturePlan
from barloom.schemas import (
    BAR_KEY,
    BAR_VALUES,
    FEATURE_FITS,
    FEED_BARS,
    FEED_SERIES_KEY,
    INSTRUMENTS,
    PRICE_DATA,
    SERIES_KEY,
)
from barloom.session import run_concurrently
from barloom.sources.configs import bundled_config_path
from barloom.sources.tables import read_landed_feed, read_table
from barloom.sources.warehouse import Warehouse


def _load_series(spark: SparkSession, data_dir: str) -> SeriesFrame:
    return series_from_prices(read_table(spark, data_dir, PRICE_DATA))


def _load_decimal_series(spark: SparkSession, data_dir: str) -> SeriesFrame:
    """Load the stored bars, keeping prices as decimals."""
    return SeriesFrame(read_table(spark, data_dir, PRICE_DATA), SERIES_KEY, BAR_VALUES)


def _compute_added_columns(
    spark: SparkSession, data_dir: str, *steps: Step
) -> DataFrame:
    """Run ``steps`` on the stored bars and return the feature columns they add."""
    series = run_steps(_load_series(spark, data_dir), *steps)
    return series.feature_rows(
        [name for name in series.features if name not in BAR_VALUES]
    )


def _run_fitted_plan(
    spark: SparkSession, data_dir: str, plan: FeaturePlan
) -> DataFrame:
    """Fit a plan, write its fitted parameters to a new warehouse, and return the transformed rows."""
    series, fitted_params = plan.fit(_load_series(spark, data_dir), uuid.uuid4().hex)
    Warehouse.empty(spark).table(FEATURE_FITS).append(
        reduce(DataFrame.union, fitted_params)
    )
    return series.feature_rows(["is_train", *series.features])


# Cleaning


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars with null volume replaced by 0 and outliers clipped to rolling IQR bounds."""
    return run_steps(_load_series(spark, data_dir), CleanBars()).feature_rows()


def clean_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw vendor series with null prices forward-filled and outliers clipped."""
    bars = get_latest_delivered_bars(read_table(spark, data_dir, FEED_BARS))
    return run_steps(
        SeriesFrame(bars, FEED_SERIES_KEY, BAR_VALUES, is_costly=True), CleanBars()
    ).feature_rows()


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per series, how many bars cleaning changes and how many are inconsistent before and after."""
    return build_cleaning_report(_load_series(spark, data_dir), CleanBars())


def impute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null volumes by forward fill, backward fill and the series mean, with one column per method."""
    series = _load_series(spark, data_dir)
    for method in FILL_METHODS:
        series = impute(series, method, **{f"volume_{method}": "volume"})
    return series.feature_rows([f"volume_{method}" for method in FILL_METHODS])


# Indicators


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close over 14 and 20 bars."""
    return _compute_added_columns(
        spark, data_dir, Indicators({"SMA": 14}), Indicators({"SMA": 20})
    )


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of the close, with a span of 20 bars."""
    return _compute_added_columns(spark, data_dir, Indicators(["EMA"]))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index."""
    return _compute_added_columns(spark, data_dir, Indicators(["RSI"]))


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar average true range."""
    return _compute_added_columns(spark, data_dir, Indicators(["ATR"]))


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume: the running sum of volume, negated where the close fell."""
    return _compute_added_columns(spark, data_dir, Indicators(["OBV"]))


def roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of change: the percentage change of the close over 10 bars."""
    return _compute_added_columns(spark, data_dir, Indicators(["ROC"]))


def vol_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the last 60 closes, divided by the close."""
    return _compute_added_columns(spark, data_dir, Indicators(["VOL_STD"]))


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-bar mean close, with bands two standard deviations above and below."""
    return _compute_added_columns(spark, data_dir, Indicators(["BBANDS"]))


def ppo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage price oscillator with its signal line and histogram."""
    return _compute_added_columns(spark, data_dir, Indicators(["PPO"]))


def all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ten indicators with default windows in single precision, dropping rows where any is null."""
    return _compute_added_columns(
        spark, data_dir, Indicators(DEFAULT_WINDOWS, drop_na=True), DowncastFeatures()
    )


# Rolling statistics, lags and regimes


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, annualised volatility and z-score of the close over 5, 20 and 60 bars."""
    return _compute_added_columns(spark, data_dir, RollingStats())


def rolling_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum close over 5, 20 and 60 bars."""
    return _compute_added_columns(spark, data_dir, RollingStats(stats=["min", "max"]))


def rolling_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of the close over 5, 20 and 60 bars."""
    return _compute_added_columns(spark, data_dir, RollingStats(stats=["skew", "kurt"]))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-bar and 5-bar lags and differences of close and volume."""
    steps = (
        Lags(columns=[column], kind=kind)
        for column in ("close", "volume")
        for kind in ("raw", "diff")
    )
    return _compute_added_columns(spark, data_dir, *steps)


def lag_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative changes of close and volume over 1 and 5 bars, forward-filling null volumes."""
    return _compute_added_columns(
        spark, data_dir, Lags(columns=["close", "volume"], kind="pct")
    )


def regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bar as bull, bear or sideways by the spread between the 20-bar and 60-bar mean close."""
    return _compute_added_columns(spark, data_dir, Regime())


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close, SMA, z-score, RSI and regime for the latest cleaned bar of each series."""
    plan = FeaturePlan(
        (
            CleanBars(),
            Indicators(["SMA", "RSI"]),
            RollingStats([20], ["zscore"]),
            Regime(one_hot=False),
        )
    )
    closes = _load_series(spark, data_dir).with_features(["close"])
    latest_bars = plan.apply(closes.reserve(plan.back)).newest()
    snapshot = with_ticker(
        latest_bars, read_table(spark, data_dir, INSTRUMENTS), "left"
    )
    return snapshot.selectExpr(
        *BAR_KEY, "ticker", "close", "sma20", "close_z20", "rsi14", "regime"
    )


# Model inputs


def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 27 features for tree models: cleaned bars, indicators, rolling statistics and lags."""
    return FeaturePlan.load("rf").apply(_load_series(spark, data_dir)).feature_rows()


def sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the input sequences for recurrent models: 60 consecutive rows of 25 scaled features."""
    return FeaturePlan.load("lstm").apply(_load_series(spark, data_dir)).feature_rows()


def stationary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the input for autoregressive models: one-step log returns of the cleaned close."""
    return (
        FeaturePlan.load("arima")
        .apply(_load_series(spark, data_dir).with_features(["close"]))
        .feature_rows()
    )


def configured_features(
    spark: SparkSession,
    data_dir: str,
    tag: str = "rf",
    config: str | Path | None = None,
) -> DataFrame:
    """Build the features that a config file lists for a model tag. Defaults to a small set of momentum features."""
    plan = FeaturePlan.load(tag, config or bundled_config_path("momentum_features"))
    return plan.apply(_load_series(spark, data_dir)).feature_rows()


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tree feature table, sync the feed, and return the feature rows rewritten by the sync."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    feed = read_landed_feed(spark, data_dir)
    feature_table = FeatureTable(warehouse, "tree_features", FeaturePlan.load("rf"))
    _, pending_sync = run_concurrently(
        spark, feature_table.rebuild, lambda: PendingSync.prepare(warehouse, feed)
    )
    return feature_table.apply(pending_sync)


# Labels, splits and fitted transforms


def labelled_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all but each series' last bar with the next close, and split by time into train, validation and holdout."""
    labelled = run_steps(
        _load_decimal_series(spark, data_dir),
        NextCloseLabel(),
        Split(validation_rows=VALIDATION_ROWS),
    )
    return labelled.keep("split_name IS NOT NULL").feature_rows(
        ["close", "target", "split_name"]
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, date range and first example of each series' training set."""
    return summarize_labelled_rows(_load_decimal_series(spark, data_dir))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale bars using the minimum and maximum of each series' training rows."""
    return _run_fitted_plan(
        spark, data_dir, FeaturePlan((HoldoutSplit(), Scale("minmax")))
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize bars using the mean and standard deviation of each series' training rows."""
    return _run_fitted_plan(
        spark, data_dir, FeaturePlan((HoldoutSplit(), Scale("standard")))
    )


def pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the tree features per series and reduce them to five principal components shared by all series."""
    return _run_fitted_plan(
        spark,
        data_dir,
        FeaturePlan.load("rf").then(HoldoutSplit(), Scale(), PrincipalComponents(5)),
    )
