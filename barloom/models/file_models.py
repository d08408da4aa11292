"""Train a next-close model for each user-supplied CSV file, using all of its numeric columns.

Schemas differ between files, so each row's inputs are stored as an array and header names are treated as data, never
as column names. A single plan therefore trains all files and supports any header name.
See ``config/train_csv_files.yaml``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from barloom.features.labels import HOLDOUT_ROWS, NextCloseLabel, Split
from barloom.features.scaling import Scale, series_name_expr
from barloom.features.steps import run_steps
from barloom.functions.columns import add_columns, aggregate, literal
from barloom.functions.numbers import finite_or_null, mape, rmse
from barloom.functions.times import utc_date
from barloom.models.estimators import make_regressor
from barloom.models.registry import MODEL_KEY, Registry, register_models
from barloom.models.regressor import Regressor
from barloom.models.scoring import predict
from barloom.models.training import predict_with
from barloom.operators.ranking import last_per_key
from barloom.operators.series import SeriesFrame
from barloom.operators.skew import salted_join
from barloom.plans.training_plan import check_tag
from barloom.schemas import FILE_RUNS, SKIPPED_FILES
from barloom.session import checkpoint, materialize, run_concurrently
from barloom.sources.configs import build_from_config, read_config
from barloom.sources.csv_files import PriceFiles, header_index_sql
from barloom.sources.warehouse import Warehouse

# Feature set name for these models. It cannot be computed from bars, so ensembles reject them.
FILE_COLUMNS = "file_columns"

_FILE_KEY = ["file_id"]


@dataclass(frozen=True)
class FilePlan:
    """The estimator, scaler and train/holdout split used for every file. Models are named ``TAG_file_ID``."""

    tag: str
    regressor: Regressor
    scale: Scale = Scale()
    split: Split = Split()

    @classmethod
    def load(cls, config: str | Path) -> FilePlan:
        return build_from_config(cls._from_config, read_config(config), "training")

    @classmethod
    def _from_config(
        cls,
        tag: str,
        estimator: str,
        params: Mapping[str, Any] | None = None,
        scaler: str = "minmax",
        holdout_rows: int = HOLDOUT_ROWS,
    ) -> FilePlan:
        check_tag(tag)
        return cls(
            tag, make_regressor(estimator, params), Scale(scaler), Split(holdout_rows)
        )


@dataclass(frozen=True)
class FileRun:
    """Training output: new model versions (with ``file_id`` and ``input_places``), predictions and run records."""

    versions: DataFrame
    predictions: DataFrame
    records: DataFrame


def train_on_files(warehouse: Warehouse, files: PriceFiles, plan: FilePlan) -> FileRun:
    """Train, register and evaluate one model per file.

    Lines are deduplicated by timestamp, keeping the last. Every column with a numeric value on any remaining line is
    an input, and lines with a missing input are dropped. Files with no close or no training rows are recorded in
    ``skipped_files``.
    """
    run_id = literal(uuid.uuid4().hex)
    lines = _deduplicate_lines(files)
    metadata = materialize(
        add_columns(
            _with_numeric_positions(files, lines),
            input_places="filled",
            input_names="transform(filled, place -> header[place])",
            close_place=f"IF(array_contains(filled, {header_index_sql('close')}), {header_index_sql('close')}, NULL)",
            model_name=f"concat({literal(plan.tag)}, '_file_', file_id)",
        )
    )
    valid_files = metadata.filter("close_place IS NOT NULL").select(
        "file_id", "input_places", "close_place"
    )
    df = _with_inputs(lines, valid_files).selectExpr(
        "file_id", "date_time", "inputs", "numbers[close_place] AS close"
    )
    labelled = run_steps(
        SeriesFrame(df, tuple(_FILE_KEY), is_costly=True), NextCloseLabel(), plan.split
    )
    raw_df = checkpoint(
        labelled.keep("split_name IS NOT NULL").feature_rows(
            ["split_name", "inputs", "target"]
        )
    )
    scalers = materialize(
        plan.scale.learn_arrays(
            raw_df.filter("split_name = 'train'"), _FILE_KEY, "inputs"
        )
    )
    examples = checkpoint(_scaled(raw_df, scalers))

    fitted = plan.regressor.fit(
        examples.filter("split_name = 'train'"), _FILE_KEY
    ).join(metadata, "file_id")
    models = add_columns(
        fitted,
        feature_set=literal(FILE_COLUMNS),
        fit_id=run_id,
        fit_series=series_name_expr(_FILE_KEY),
    )
    fits = add_columns(
        scalers,
        fit_id=run_id,
        step="'scaler'",
        series=series_name_expr(_FILE_KEY),
        learned="_learned",
    )
    skip_reason = "IF(close_place IS NULL, 'no_close', 'no_training_row')"
    skipped = add_columns(
        metadata.join(scalers, "file_id", "left_anti"), reason=skip_reason
    )
    versions, _ = run_concurrently(
        warehouse.spark,
        lambda: register_models(
            warehouse, plan.regressor.as_versions(models, "input_names"), [fits]
        ),
        lambda: warehouse.table(SKIPPED_FILES).replace(skipped),
    )

    versions = versions.join(
        metadata.select("model_name", "file_id", "ticker", "input_places"), "model_name"
    )
    predictions = predict_with(plan.regressor, examples, versions, _FILE_KEY)
    runs_table = warehouse.table(FILE_RUNS)
    runs_table.append(
        add_columns(
            _compute_error_metrics(predictions).join(versions, "file_id"), run_id=run_id
        )
    )
    return FileRun(
        versions, predictions, runs_table.read().filter(f"run_id = {run_id}")
    )


def get_input_weights(run: FileRun) -> DataFrame:
    """Return each file's inputs with their position, name and, for linear models, ``weight`` on the scaled value."""
    models = run.versions.join(
        run.records.select("file_id", "n_train", "rmse_holdout"), "file_id"
    )
    return models.selectExpr(
        "*", "posexplode(input_places) AS (own, input_place)"
    ).selectExpr(
        "file_id",
        "input_place",
        "input_names[own] AS input_name",
        "n_train",
        f"{finite_or_null('get(weights, own).weight')} AS weight",
        f"{finite_or_null('intercept')} AS intercept",
        f"{finite_or_null('rmse_holdout')} AS rmse_holdout",
    )


def predict_files(
    registry: Registry, files: PriceFiles, selected_versions: DataFrame
) -> DataFrame:
    """Predict the next close for every complete line, using the model in ``selected_versions`` for its ``file_id``.

    Inputs are matched by name, in any column order. Duplicate names are matched to numeric columns from left to right.
    """
    lines = _deduplicate_lines(files)
    models = selected_versions.select("file_id", *MODEL_KEY).join(
        registry.versions, list(MODEL_KEY)
    )
    dup_idx = "size(filter(slice(input_names, 1, own), earlier -> earlier = name))"
    positions = f"transform(input_names, (name, own) -> get(filter(filled, place -> header[place] = name), {dup_idx}))"
    positions_df = add_columns(
        models.join(_with_numeric_positions(files, lines), "file_id"),
        input_places=positions,
    )
    df = _with_inputs(lines, positions_df.select("file_id", "input_places")).select(
        "file_id", "date_time", "inputs"
    )
    scalers = models.selectExpr("file_id", "fit_id", "fit_series AS series").join(
        registry.fits, ["fit_id", "series"]
    )
    scaled_df = _scaled(
        checkpoint(df), scalers.selectExpr("file_id", "learned AS _learned")
    )
    return predict(checkpoint(scaled_df), models, _FILE_KEY, ["date_time"])


def _deduplicate_lines(files: PriceFiles) -> DataFrame:
    timestamped_df = files.numbers().filter("date_time IS NOT NULL")
    return materialize(
        last_per_key(timestamped_df, ["file_id", "date_time"], ["line_number"])
    )


def _with_numeric_positions(files: PriceFiles, lines: DataFrame) -> DataFrame:
    """Return the headers with ``filled``: the positions of columns after the timestamp that have a numeric value."""
    cells = lines.selectExpr(
        "file_id", "posexplode(numbers) AS (place, number)"
    ).filter("number IS NOT NULL")
    joined = files.headers.join(
        aggregate(cells, _FILE_KEY, filled="sort_array(collect_set(place))"),
        "file_id",
        "left",
    )
    return add_columns(
        joined, filled="filter(filled, place -> place BETWEEN 1 AND size(header) - 1)"
    )


def _with_inputs(lines: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Add the ``inputs`` array from each file's ``input_places``, and drop lines with a null input."""
    inputs_expr = "transform(input_places, place -> get(numbers, place))"
    inputs_df = add_columns(
        salted_join(lines, positions_df, _FILE_KEY, ["date_time"]), inputs=inputs_expr
    )
    return inputs_df.filter("forall(inputs, value -> value IS NOT NULL)")


def _scaled(df: DataFrame, scalers: DataFrame) -> DataFrame:
    """Scale ``inputs`` by the fitted offset and divisor, which are applied the same way for every scaling method."""
    joined = salted_join(df, scalers, _FILE_KEY, ["date_time"])
    return add_columns(joined, inputs=Scale().scaled_array("inputs")).drop("_learned")


def _compute_error_metrics(predictions: DataFrame) -> DataFrame:
    return aggregate(
        predictions,
        _FILE_KEY,
        date_start=utc_date("min(date_time)"),
        date_end=utc_date("max(date_time)"),
        n_train="count_if(split_name = 'train')",
        **{
            f"{metric.__name__}_{split}": metric(
                "target", "prediction", f"split_name = '{split}'"
            )
            for split in ("train", "holdout")
            for metric in (mape, rmse)
        },
    )
