"""Batch scoring of the served ensembles over full price histories, from stored daily bars or CSV files.

If a model version cannot be loaded or scored, these jobs fail with an error that names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.features.labels import NextCloseLabel
from barloom.features.steps import run_steps, series_from_prices
from barloom.functions.columns import add_columns, aggregate
from barloom.functions.intervals import DAILY, IS_DAILY
from barloom.functions.numbers import mape, rmse
from barloom.models.scoring import raise_on_scoring_error
from barloom.operators.ranking import last_per_key
from barloom.operators.series import SeriesFrame
from barloom.schemas import BAR_VALUES, PRICE_DATA, PRICES, SKIPPED_FILES
from barloom.serving.ensembles import Ensembles
from barloom.serving.routing import META_SLOT
from barloom.session import materialize, run_concurrently
from barloom.sources.csv_files import PriceFiles
from barloom.sources.warehouse import Warehouse


def daily_history(prices: DataFrame) -> SeriesFrame:
    return series_from_prices(prices.filter(IS_DAILY), ["instrument_id"])


def score_every_bar(
    ensembles: Ensembles, instruments: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one row per daily bar and resolved base model, with a null prediction where inputs are missing."""
    history = daily_history(prices)
    assets = materialize(ensembles.assets_of(instruments))
    slots = assets.selectExpr("instrument_id", "inline(members)")
    base_models = slots.filter(f"slot != {META_SLOT} AND model_version IS NOT NULL")
    expected = (
        history.result()
        .join(base_models, "instrument_id")
        .select("instrument_id", "date_time", "slot", "tag")
    )
    scored = raise_on_scoring_error(
        ensembles.score(history, assets, prices.filter(IS_DAILY))
    )
    return expected.join(
        scored.drop("tag"), ["instrument_id", "date_time", "slot"], "left"
    )


def backtest(
    ensembles: Ensembles, instruments: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute MAPE and RMSE on the next daily close per instrument, for the ensemble and a no-change baseline."""
    history = daily_history(prices)
    assets = materialize(ensembles.assets_of(instruments).filter("is_resolved"))
    labelled = (
        run_steps(history, NextCloseLabel("actual"))
        .feature_rows(["close", "actual"])
        .filter("actual IS NOT NULL")
    )
    is_scored = "prediction IS NOT NULL"
    return aggregate(
        raise_on_scoring_error(
            ensembles.predict_bars(history, assets, prices.filter(IS_DAILY), labelled)
        ),
        ["instrument_id"],
        n_scored="count(prediction)",
        mape=mape("actual", "prediction"),
        rmse=rmse("actual", "prediction"),
        naive_mape=mape("actual", "close", is_scored),
        naive_rmse=rmse("actual", "close", is_scored),
    ).filter("n_scored > 0")


def score_files(
    warehouse: Warehouse, ensembles: Ensembles, files: PriceFiles
) -> DataFrame:
    """Return the ensemble prediction for every bar of every file, treating each file as a separate series.

    Lines are deduplicated by timestamp, keeping the last, and missing prices are forward-filled. Files whose ticker
    has no ensemble, or an ensemble with an unresolved model, are recorded in ``skipped_files``.
    """
    lines = materialize(files.lines().drop("line"))
    file_assets = files.headers.selectExpr("file_id", "ticker AS symbol").join(
        ensembles.assets, "symbol", "left"
    )
    series, served_files = run_concurrently(
        warehouse.spark,
        lambda: _build_file_series(lines),
        lambda: _quarantine_unserved_files(warehouse, file_assets),
    )
    bars = series.result().select("file_id", "date_time")
    market = warehouse.table(PRICE_DATA).read_interval(DAILY)
    predictions = raise_on_scoring_error(
        ensembles.predict_bars(series, served_files, market, bars)
    )
    return predictions.select("file_id", "symbol", "date_time", "prediction")


def _quarantine_unserved_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    files = materialize(files)
    reason = "IF(is_resolved IS NULL, 'unknown_asset', 'unknown_model')"
    skipped = add_columns(
        files.filter("is_resolved IS NOT TRUE"), ticker="symbol", reason=reason
    )
    warehouse.table(SKIPPED_FILES).replace(skipped)
    return files.filter("is_resolved")


def _build_file_series(lines: DataFrame) -> SeriesFrame:
    valid_lines = lines.filter("date_time IS NOT NULL")
    bars = SeriesFrame(
        last_per_key(valid_lines, ["file_id", "date_time"], ["line_number"]),
        ("file_id",),
    )
    filled = bars.fill_forward(**{price: price for price in PRICES}).keep_complete(
        PRICES
    )
    return filled.with_features(BAR_VALUES).known_filled(PRICES)
