"""Helpers for building test data and comparing results."""

from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.schemas import INSTRUMENTS, MARKET_SESSIONS, PRICE_DATA
from barloom.sources.warehouse import Table


def at(text):
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def make_arrow_table(schema, rows):
    """Build an Arrow table for a spec or DDL from dicts or tuples. Missing fields are null; pass decimals as floats."""
    target_schema = to_arrow_schema(StructType.fromDDL(getattr(schema, "ddl", schema)))
    input_schema = pa.schema(
        field.with_type(pa.float64()) if pa.types.is_decimal(field.type) else field
        for field in target_schema
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(target_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, input_schema).cast(target_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        StructType.fromDDL(getattr(schema, "ddl", schema)),
    )


def bars(closes, instrument_id=1, interval="1d", times=None, volumes=None):
    """Generate OHLCV rows around the given close prices, by default one per day from 2024-01-02."""
    rng = np.random.default_rng(instrument_id)
    times = times or [
        at("2024-01-02") + timedelta(days=day) for day in range(len(closes))
    ]
    return [
        {
            "instrument_id": instrument_id,
            "bar_interval": interval,
            "date_time": time,
            "open": round(close + rng.normal(0, 0.3), 4),
            "high": round(close + rng.uniform(0.1, 1), 4),
            "low": round(close - rng.uniform(0.1, 1), 4),
            "close": round(close, 6),
            "volume": volumes[i] if volumes else int(rng.integers(100, 1000)),
        }
        for i, (time, close) in enumerate(zip(times, closes))
    ]


def seed_january_store(warehouse, days):
    """Seed January 2024 with weekday sessions and instrument A's bars on the given days (close = day of month)."""
    weekdays = [
        day
        for n in range(30)
        if (day := at("2024-01-02") + timedelta(days=n)).weekday() < 5
    ]
    rows_by_spec = {
        INSTRUMENTS: [(1, "A")],
        PRICE_DATA: bars(days, times=[at(f"2024-01-{day:02}") for day in days]),
        MARKET_SESSIONS: [
            ("NYSE", day.date(), day.replace(hour=14), day.replace(hour=21))
            for day in weekdays
        ],
    }
    for spec, rows in rows_by_spec.items():
        warehouse.table(spec).replace(make_df(warehouse.spark, spec, rows))


def random_walk(length, seed, start=100.0):
    return start * np.exp(
        np.cumsum(np.random.default_rng(seed).normal(0, 0.01, length))
    )


def make_feed_row(
    feed_id,
    ticker="ACME",
    time="2025-03-07",
    price=10.0,
    fetched="2025-03-08",
    **fields,
):
    """Build a valid vendor feed row, with optional field overrides."""
    row = {
        "feed_id": feed_id,
        "ticker": ticker,
        "bar_interval": "1d",
        "bar_time": time,
        "fetched_at": at(fetched),
    }
    return (
        row
        | dict.fromkeys(("open", "high", "low", "close", "adj_close"), price)
        | {"volume": 100.0}
        | fields
    )


@contextmanager
def stopping_before_write(spec):
    """Inject a failure just before the given table is written, and assert that the wrapped job raises it."""
    original_write = Table._write

    def fail_or_write(self, *args):
        if self.spec.name == spec.name:
            raise RuntimeError("stopped on purpose")
        original_write(self, *args)

    with patch.object(Table, "_write", fail_or_write), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def corrupt_files_without(stored_table, column_name, value):
    """Corrupt the live data files that do not contain the value, so reading them fails. Return the file count."""
    files = [
        file
        for folder in stored_table.live_folders()
        for file in (Path(stored_table.path) / folder).glob("*.parquet")
    ]
    unmatched_files = [
        file
        for file in files
        if value not in pq.ParquetFile(file).read()[column_name].to_pylist()
    ]
    for file in unmatched_files:
        file.write_bytes(b"not Parquet")
    return len(unmatched_files)


def physical_plan(rows):
    with redirect_stdout(StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def table(rows):
    """Convert to an Arrow table, normalising timezone-aware timestamps to UTC."""
    data = rows.toArrow() if isinstance(rows, DataFrame) else pa.table(rows)
    utc_type = pa.timestamp("us", "UTC")
    return data.cast(
        pa.schema(
            f.with_type(utc_type) if getattr(f.type, "tz", None) else f
            for f in data.schema
        )
    )


def records(rows, *order):
    """Collect rows as dicts, sorted by the given columns."""
    data = table(rows)
    return (
        data.sort_by([(name, "ascending") for name in order]) if order else data
    ).to_pylist()


def column(rows, name, order="date_time"):
    return [record[name] for record in records(rows, order)]


def collect_as_dict(rows, key_col, value_col):
    pairs = [(record[key_col], record[value_col]) for record in records(rows)]
    assert len(pairs) == len(dict(pairs)), f"{key_col} is not unique"
    return dict(pairs)


def run_sql(data_dir, query):
    """Run a DuckDB query with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return table(connection.sql(query).to_arrow_table())


def assert_within_rank_error(estimate, values, quantile, relative_error):
    """Assert that an approximate quantile has a relative rank error of at most ``relative_error``."""
    ranks = (
        np.floor((quantile - relative_error) * len(values)),
        np.ceil((quantile + relative_error) * len(values)) + 1,
    )
    low, high = np.sort(values)[np.clip(ranks, 1, len(values)).astype(int) - 1]
    assert low <= estimate <= high


def assert_same_rows(actual, expected, rtol=1e-9, atol=1e-9):
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within the tolerances."""
    actual, expected = table(actual), table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            rtol,
            atol,
        )


def _assert_same_values(name, actual, expected, rtol, atol):
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(expected.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name}: lengths differ"
        return _assert_same_values(
            name, actual.flatten(), expected.flatten(), rtol, atol
        )
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    if not pa.types.is_floating(expected.type):
        assert actual.equals(expected), f"{name}: {actual.diff(expected)[:300]}"
        return
    rtol = max(rtol, 1e-6) if pa.types.is_float32(expected.type) else rtol
    arrays = [values.drop_null().to_numpy() for values in (actual, expected)]
    np.testing.assert_allclose(
        *arrays, rtol=rtol, atol=atol, equal_nan=False, err_msg=name
    )
