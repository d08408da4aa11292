"""Tests that splitting long series into segments does not change results."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from barloom.features.cleaning import CleanBars
from barloom.features.indicators import Indicators
from barloom.features.queries import market_snapshot
from barloom.features.rolling import Lags, RollingStats
from barloom.features.steps import series_from_table, run_steps, series_from_prices
from barloom.operators.smoothing import memory, span_decay
from barloom.schemas import INSTRUMENTS, PRICE_DATA
from barloom.session import GROUP_ROWS
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    at,
    bars,
    make_df,
    physical_plan,
    random_walk,
    table,
)


def make_minute_bars(spark, closes):
    closes = np.round(closes, 6)
    columns = {
        "open": closes,
        "high": closes + 0.5,
        "low": closes - 0.25,
        "close": closes,
    }
    times = pd.date_range("2020-01-01", periods=len(closes), freq="min", tz="UTC")
    bars_pdf = pd.DataFrame(
        {"instrument_id": 1, "bar_interval": "1m", "date_time": times, **columns}
    )
    return series_from_prices(
        spark.createDataFrame(
            bars_pdf.assign(volume=np.arange(len(closes)) % 13).pipe(table)
        )
    )


def to_sorted_pandas(series):
    return table(series.result()).sort_by("date_time").to_pandas()


def reference_indicators(closes):
    """Compute the recursive indicators with pandas in a single pass over the whole series."""
    close = pd.Series(np.round(closes, 6))

    def ewma(values, **ewm_kwargs):
        return values.ewm(adjust=False, **ewm_kwargs).mean()

    delta = close.diff().fillna(0)
    gain = ewma(delta.clip(lower=0), alpha=1 / 14)
    loss = ewma(-delta.clip(upper=0), alpha=1 / 14)
    true_range = (
        pd.concat([(delta + 0.5).abs(), (delta - 0.25).abs()], axis=1)
        .max(axis=1)
        .clip(lower=0.75)
    )
    seeded_true_range = pd.concat(
        [pd.Series([true_range[:14].mean()], [13]), true_range[14:]]
    )
    ppo = 100 * (ewma(close, span=12) / ewma(close, span=26, min_periods=26) - 1)
    return {
        "ema20": ewma(close, span=20, min_periods=20),
        "rsi14": (100 * gain / (gain + loss))
        .where(loss > 0, 100)
        .where(close.index >= 13),
        "atr14": ewma(seeded_true_range, alpha=1 / 14).reindex(
            close.index, fill_value=0
        ),
        "obv": (np.where(delta < 0, -1, 1) * (close.index.to_numpy() % 13)).cumsum(),
        "ppo": ppo,
        "ppo_sig": ewma(ppo, span=9, min_periods=9),
    }


def test_recursive_indicators_match_single_pass_across_segments(spark, tune):
    tune(GROUP_ROWS, 1000)
    step = Indicators(["EMA", "RSI", "ATR", "OBV", "PPO"])
    boundary = 4 * step.back
    closes = random_walk(2 * boundary + 5000, seed=1)
    closes[100] *= 1e6
    # This flat run spans a segment boundary, so its RSI depends only on price changes whose weights have decayed to almost zero.
    closes[boundary - 5000 : boundary + 2000] = closes[boundary - 5000]

    series = run_steps(make_minute_bars(spark, closes), step)

    assert series.rows.select("_segment").distinct().count() == 3
    result = to_sorted_pandas(series)
    for name, expected in reference_indicators(closes).items():
        np.testing.assert_allclose(
            result[name], expected, rtol=1e-9, atol=1e-9, err_msg=name
        )


@pytest.mark.parametrize("group_rows", [1000, 1_000_000])
def test_rsi_stays_constant_over_long_flat_run(spark, tune, group_rows):
    tune(GROUP_ROWS, group_rows)
    walk = random_walk(300, seed=5)
    closes = np.r_[[walk[0]] * 100, walk, [walk[-1]] * 110_000, walk[-1] - 1]

    rsi = to_sorted_pandas(
        run_steps(make_minute_bars(spark, closes), Indicators(["RSI"]))
    )["rsi14"]

    rsi_before_flat = reference_indicators(closes[:400])["rsi14"]
    np.testing.assert_allclose(
        rsi,
        np.r_[rsi_before_flat, [rsi_before_flat[399]] * 110_000, 0],
        rtol=1e-9,
        atol=1e-9,
    )


def test_latest_row_is_correct_in_single_row_segment(spark, tune):
    series = series_from_prices(
        make_df(
            spark,
            PRICE_DATA,
            bars(random_walk(241, seed=3)) + bars([1, 2], instrument_id=2),
        )
    )
    step = RollingStats([7, 13])
    unsegmented = table(run_steps(series, step).newest())

    tune(GROUP_ROWS, 60)

    assert_same_rows(run_steps(series, step).newest(), unsegmented)


def test_snapshot_carries_rsi_forward_across_flat_segment(spark, tune, tmp_path):
    walk = random_walk(300, seed=5)
    closes = np.r_[walk, [walk[-1]] * 52_000]
    times = [
        at("2024-01-02") + timedelta(minutes=minute) for minute in range(len(closes))
    ]
    pq.write_table(
        make_arrow_table(PRICE_DATA, bars(closes, interval="1m", times=times)),
        tmp_path / "price_data.parquet",
    )
    pq.write_table(
        make_arrow_table(INSTRUMENTS, [(1, "A")]), tmp_path / "instruments.parquet"
    )
    tune(GROUP_ROWS, 1_000_000)
    unsegmented = table(market_snapshot(spark, str(tmp_path)))

    tune(GROUP_ROWS, 1000)

    segmented_df = market_snapshot(spark, str(tmp_path))
    assert (
        "_segment" in physical_plan(segmented_df)
        and unsegmented["rsi14"][0].as_py() < 100
    )
    assert_same_rows(segmented_df, unsegmented)


@pytest.mark.parametrize("windows", [[1, 2, 7, 13], [5, 101, 250]])
def test_pooled_moments_match_per_window_computation(spark, windows):
    closes = np.round(random_walk(400, seed=4, start=1e5), 6)
    closes[50] *= 1e4
    result = to_sorted_pandas(
        run_steps(
            make_minute_bars(spark, closes), RollingStats(windows, ["mean", "std"])
        )
    )
    for window in windows:
        values = np.lib.stride_tricks.sliding_window_view(
            np.r_[[np.nan] * (window - 1), closes], window
        )
        np.testing.assert_allclose(
            result[f"close_mean{window}"], values.mean(axis=1), rtol=1e-12
        )
        np.testing.assert_allclose(
            result[f"close_std{window}"], values.std(axis=1), rtol=1e-10
        )


@pytest.mark.parametrize("span", [1, 2, 3])
def test_short_span_ema_matches_pandas_across_many_blocks(spark, span):
    closes = random_walk(4 * memory(span_decay(3)), seed=span)
    result = to_sorted_pandas(
        run_steps(make_minute_bars(spark, closes), Indicators({"EMA": span}))
    )
    expected = (
        pd.Series(np.round(closes, 6))
        .ewm(span=span, adjust=False, min_periods=span)
        .mean()
    )
    np.testing.assert_allclose(result[f"ema{span}"], expected, rtol=1e-12)


def test_windows_exclude_rows_dropped_by_earlier_step(spark, tune):
    closes = random_walk(600, seed=2)
    closes[100:400] = 7
    prices_df = make_df(
        spark, PRICE_DATA, bars(closes) + bars(closes[:20], instrument_id=2)
    )
    steps = RollingStats([3], ["zscore"], drop_na=True), Lags([2], ["close_z3"], "diff")
    unsegmented = table(run_steps(series_from_prices(prices_df), *steps).result())

    tune(GROUP_ROWS, 40)

    assert_same_rows(
        run_steps(series_from_prices(prices_df), *steps).result(), unsegmented
    )


def test_null_runs_longer_than_a_segment_are_filled(spark, tune):
    values = [None] * 500
    values[45], values[79], values[80], values[430] = 1.0, 2.0, 3.0, 4.0
    rows = [
        ("A", at("2024-01-01") + timedelta(hours=n), value)
        for n, value in enumerate(values)
    ]
    series = series_from_table(
        make_df(spark, "name string, date_time timestamp, close double", rows), ["name"]
    )
    cleaned_unsegmented = table(run_steps(series, CleanBars(window=5)).result())

    tune(GROUP_ROWS, 40)

    filled_pdf = to_sorted_pandas(
        series.reserve(back=7, ahead=3)
        .fill_forward(past="close")
        .fill_backward(future="close")
    )
    pd.testing.assert_series_equal(
        filled_pdf["past"], filled_pdf["close"].ffill(), check_names=False
    )
    pd.testing.assert_series_equal(
        filled_pdf["future"], filled_pdf["close"].bfill(), check_names=False
    )
    assert_same_rows(
        run_steps(series, CleanBars(window=5)).result(), cleaned_unsegmented
    )


def test_segment_size_is_bounded_with_skewed_timestamps(spark, tune):
    tune(GROUP_ROWS, 100)
    times = [
        at("2001-01-01"),
        *(at("2024-01-01") + timedelta(microseconds=n) for n in range(1500)),
        at("2030-01-01"),
    ]
    series = (
        series_from_prices(
            make_df(spark, PRICE_DATA, bars(np.ones(len(times)), times=times))
        )
        .reserve(10, 5)
        .looking()
    )

    segment_sizes = [
        row["count"] for row in series.rows.groupBy("_segment").count().collect()
    ]

    assert max(segment_sizes) == 100 + 10 + 5
    assert series.result().count() == len(times)
