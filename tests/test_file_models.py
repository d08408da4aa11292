"""Tests for training one model per CSV file, using Python's csv module and NumPy as the reference."""

import csv
import io
import re

import numpy as np
from barloom.functions.times import TIMESTAMP_PATTERN
from barloom.models import queries
from barloom.models.file_models import FilePlan, get_input_weights, train_on_files
from tests.brute_force import rmse, fit_scaled_ridge
from tests.helpers import at, column, records, run_sql


def number(text):
    return (
        float(text)
        if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text)
        else np.nan
    )


def instant(text):
    try:
        return (
            at(text) if re.match(TIMESTAMP_PATTERN.replace(r"\z", "$"), text) else None
        )
    except ValueError:
        return None


def reference_weights(text, holdout_rows=60):
    """Return (column index, name, training row count, weight, intercept, holdout RMSE) for each feature of a file."""
    header, *lines = [*csv.reader(io.StringIO(text, newline="")), []]
    rows_by_time = {
        instant(line[0]): list(map(number, [*line, *[""] * len(header)][: len(header)]))
        for line in lines
        if line
    }
    values = np.array(
        [rows_by_time[time] for time in sorted(rows_by_time.keys() - {None})]
    )
    feature_indices = [
        i
        for i in range(1, len(header))
        if len(values) and not np.isnan(values[:, i]).all()
    ]
    close_index = next(
        (i for i in range(1, len(header)) if header[i].lower() == "close"), None
    )
    if close_index not in feature_indices:
        return []
    values = values[~np.isnan(values[:, feature_indices]).any(axis=1)]
    inputs = values[:-1, feature_indices]
    targets = values[1:, close_index]
    n_train = len(values) - 1 - holdout_rows
    if n_train < 1:
        return []
    model, intercept, weights = fit_scaled_ridge(inputs[:n_train], targets[:n_train], 1)
    holdout_rmse = rmse(targets[n_train:], model(inputs[n_train:]))
    return [
        (i, header[i], n_train, weight, intercept, holdout_rmse)
        for i, weight in zip(feature_indices, weights)
    ]


def assert_same_weights(df, expected):
    actual = [tuple(row.values())[1:] for row in records(df, "file_id", "input_place")]
    assert [row[:3] for row in actual] == [row[:3] for row in expected] != []
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-7, atol=1e-7
    )


def test_trains_each_file_on_its_own_columns(spark, data_dir):
    csv_texts = run_sql(data_dir, "SELECT csv_text FROM price_files ORDER BY file_id")[
        "csv_text"
    ].to_pylist()
    expected = [row for text in csv_texts for row in reference_weights(text)]
    assert_same_weights(queries.train_csv_files(spark, data_dir), expected)
