"""Schemas and keys for every table that the jobs read or write."""

from __future__ import annotations

from dataclasses import dataclass

from barloom.functions.intervals import bar_partition, year_month

PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")

# A series is one instrument at one bar interval. Vendor rows identify the instrument by ticker.
SERIES_KEY = ("instrument_id", "bar_interval")
BAR_KEY = (*SERIES_KEY, "date_time")
FEED_SERIES_KEY = ("ticker", "bar_interval")
FEED_BAR_KEY = (*FEED_SERIES_KEY, "date_time")

# Partition columns that a written table has in addition to its declared schema.
PARTITION, BUCKET = "part", "key_bucket"
# Every bucket count divides this value, so a single hash of a key determines its bucket in any table.
MAX_BUCKETS = 1 << 14

PRICE_TYPE = "decimal(20,6)"
_WEIGHTS = "array<struct<feature: string, weight: double>>"
_NODES = """array<struct<tree: int, node: int, feature: string, threshold: double,
    left_node: int, right_node: int, leaf_value: double>>"""

_STORED_VALUES = (
    ", ".join(f"{price} {PRICE_TYPE}" for price in PRICES) + ", volume bigint"
)
_FLOAT_VALUES = ", ".join(f"{value} double" for value in BAR_VALUES)
_ORIGIN = "fetched_at timestamp, feed_id bigint"


def bucket_hash(column: str) -> str:
    return f"int(pmod(xxhash64(string({column})), {MAX_BUCKETS}))"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema, and the non-null key columns that identify and sort its rows.

    Large tables also have a ``partition``: a SQL expression that derives the partition value from a row's key.
    Bar tables split each partition further into hash buckets on the key column ``bucket_by``.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    partition: str | None = None
    bucket_by: str | None = None

    def folders(self, n_buckets: int) -> dict[str, str]:
        """Return the SQL expression for each partition column, in directory order."""
        exprs = {
            PARTITION: self.partition,
            BUCKET: self.bucket_by and f"{bucket_hash(self.bucket_by)} % {n_buckets}",
        }
        return {name: expr for name, expr in exprs.items() if expr}


# Inputs

INSTRUMENTS = TableSpec(
    "instruments",
    "id bigint, ticker string, company_name string, sector string, industry string, currency string, country string",
    ("id",),
)
# fetched_at and feed_id identify a bar's source download, and is_adjusted indicates whether its prices were adjusted
# for splits and dividends. All three are null for bars loaded from other sources.
PRICE_DATA = TableSpec(
    "price_data",
    f"""instrument_id bigint, bar_interval string, date_time timestamp, {_STORED_VALUES}, {_ORIGIN},
    is_adjusted boolean""",
    ("bar_interval", "instrument_id", "date_time"),
    bar_partition(),
    "instrument_id",
)
FEED_BARS = TableSpec(
    "feed_bars",
    f"ticker string, bar_interval string, bar_time string, {_FLOAT_VALUES}, adj_close double, {_ORIGIN}",
    ("feed_id",),
)
PRICE_FILES = TableSpec(
    "price_files", "file_id bigint, ticker string, csv_text string", ("file_id",)
)
MARKET_SESSIONS = TableSpec(
    "market_sessions",
    "calendar_name string, session_date date, market_open timestamp, market_close timestamp",
    ("calendar_name", "session_date"),
)
PRICE_REQUESTS = TableSpec(
    "price_requests",
    """request_id bigint, ticker string, bar_interval string, start_time timestamp, end_time timestamp,
    period_text string, calendar_name string, zone_name string, requested_at timestamp""",
    ("request_id",),
)
PURGE_REQUESTS = TableSpec(
    "purge_requests",
    "purge_id bigint, instrument_id bigint, bar_interval string, start_time timestamp, end_time timestamp",
    ("purge_id",),
)
INSTRUMENT_CHANGES = TableSpec(
    "instrument_changes",
    """change_id bigint, change_kind string, instrument_id bigint, ticker string,
    field_values array<struct<field_name: string, field_value: string>>, changed_at timestamp""",
    ("change_id",),
)
FORECAST_REQUESTS = TableSpec(
    "forecast_requests",
    "request_id bigint, ticker string, date_text string, requested_at timestamp",
    ("request_id",),
)
ASSET_CONFIGS = TableSpec(
    "asset_configs",
    """entry_id bigint, symbol string, base_models array<struct<tag: string, uri: string>>, strategy string,
    meta_model string, threshold_mape double""",
    ("entry_id",),
)
# feature_steps holds the model's feature plan as JSON. If it is null, feature_set names a built-in plan.
# packed, if not null, holds the serialized model as chunks in its native format; input_names lists its inputs in order.
# fit_id and fit_series reference feature_fits. If fit_series is null, each scored series uses its own fit.
MODEL_VERSIONS = TableSpec(
    "model_versions",
    f"""model_name string, model_version bigint, aliases array<string>, estimator string, feature_set string,
    intercept double, weights {_WEIGHTS}, nodes {_NODES}, packed array<binary>, feature_steps string, params string,
    input_names array<string>, fit_id string, fit_series string""",
    ("model_name", "model_version"),
)
FEATURE_FITS = TableSpec(
    "feature_fits",
    "fit_id string, step string, series string, learned array<double>",
    ("fit_id", "step", "series"),
)
PREDICTIONS = TableSpec(
    "predictions",
    """id bigint, instrument_id bigint, forecast_date timestamp_ntz, predicted_value double, model_name string,
    confidence double""",
    ("id",),
)

# Rejected rows, with the rejection reason

REJECTED_BARS = TableSpec(
    "rejected_bars",
    f"{FEED_BARS.ddl}, date_time timestamp, reason string",
    FEED_BARS.key,
)
REJECTED_CHANGES = TableSpec(
    "rejected_changes",
    f"{INSTRUMENT_CHANGES.ddl}, reason string",
    INSTRUMENT_CHANGES.key,
)
REJECTED_REQUESTS = TableSpec(
    "rejected_requests",
    "request_id bigint, ticker string, status string",
    ("request_id",),
)
REJECTED_ENTRIES = TableSpec(
    "rejected_entries", "entry_id bigint, symbol string, problem string", ("entry_id",)
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    "file_id bigint, line_number bigint, line string",
    ("file_id", "line_number"),
)
SKIPPED_FILES = TableSpec(
    "skipped_files", "file_id bigint, ticker string, reason string", ("file_id",)
)

# Results

ACCEPTED_BARS = TableSpec(
    "accepted_bars", f"{FEED_BARS.ddl}, date_time timestamp", FEED_BARS.key
)
LANDED_BARS = TableSpec(
    "landed_bars",
    f"ticker string, bar_interval string, date_time timestamp, {_FLOAT_VALUES}, adj_close double, {_ORIGIN}",
    (*FEED_BAR_KEY, "feed_id"),
    bar_partition(),
    "ticker",
)
LANDED_FILES = TableSpec(
    "landed_files",
    "path string, n_bytes bigint, modified_at timestamp",
    ("path", "n_bytes", "modified_at"),
)
SYNC_REPORTS = TableSpec(
    "sync_reports", "request_id bigint, n_affected bigint", ("request_id",)
)
FILE_BARS = TableSpec(
    "file_bars",
    f"file_id bigint, ticker string, date_time timestamp, line_number bigint, {_FLOAT_VALUES}",
    ("file_id", "date_time", "line_number"),
)
MODEL_ALIASES = TableSpec(
    "model_aliases",
    "model_name string, alias string, model_version bigint",
    ("model_name", "alias"),
)
MODELS_SERVED = TableSpec(
    "models_served",
    "symbol string, slot int, tag string, model_name string, model_version bigint",
    ("symbol", "slot"),
)
FORECASTS = TableSpec(
    "forecasts",
    "request_id bigint, status string, n_bars bigint, last_bar_time timestamp, prediction double",
    ("request_id",),
)

# Training runs

MODEL_RUNS = TableSpec(
    "model_runs",
    """run_id string, instrument_id bigint, tag string, model_name string, model_version bigint, params string,
    date_start date, date_end date, n_train bigint, n_val bigint, mape_train double, rmse_train double,
    mape_val double, rmse_val double, mape_holdout double, rmse_holdout double""",
    ("run_id", "instrument_id", "tag"),
)
TUNING_RUNS = TableSpec(
    "tuning_runs",
    """run_id string, instrument_id bigint, candidate int, feature_set string, n_inputs int, params string,
    n_train bigint, rmse_val double, is_best boolean, rmse_holdout double""",
    ("run_id", "instrument_id", "candidate"),
)
FILE_RUNS = TableSpec(
    "file_runs",
    """run_id string, file_id bigint, ticker string, model_name string, model_version bigint, params string,
    date_start date, date_end date, n_train bigint, mape_train double, rmse_train double, mape_holdout double,
    rmse_holdout double""",
    ("run_id", "file_id"),
)
ENSEMBLE_RUNS = TableSpec(
    "ensemble_runs",
    "run_id string, instrument_id bigint, strategy string, mape_combined double, rmse_combined double",
    ("run_id", "instrument_id"),
)
SHARED_RUNS = TableSpec(
    "shared_runs",
    """model_name string, model_version bigint, split_name string, params string, date_start date, date_end date,
    n_rows bigint, mape double, rmse double""",
    ("model_name", "model_version", "split_name"),
)

# Tables maintained by streaming jobs

LATEST_PRICES = TableSpec(
    "latest_prices",
    "ticker string, bar_interval string, date_time timestamp, fetched_at timestamp, price double",
    FEED_SERIES_KEY,
)
STREAMED_BARS = TableSpec(
    "streamed_bars",
    f"ticker string, bar_interval string, date_time timestamp, {_STORED_VALUES}, {_ORIGIN}",
    FEED_BAR_KEY,
    bar_partition(),
    "ticker",
)
LATEST_INDICATORS = TableSpec(
    "latest_indicators",
    """ticker string, bar_interval string, n_bars bigint, date_time timestamp, sma20 double, ema20 double,
    rsi14 double, atr14 double, obv bigint, tail struct<start: timestamp, n_bars: bigint, obv: bigint>""",
    FEED_SERIES_KEY,
)
SESSION_BARS = TableSpec(
    "session_bars",
    "ticker string, bar_interval string, session_date date, date_time timestamp, n_expected bigint, on_grid boolean",
    (*FEED_SERIES_KEY, "session_date", "date_time"),
    year_month("session_date"),
)
SESSION_GAPS = TableSpec(
    "session_gaps",
    "ticker string, bar_interval string, session_date date, n_expected bigint, n_missing bigint, n_off_grid bigint",
    (*FEED_SERIES_KEY, "session_date"),
    year_month("session_date"),
)
DAILY_ERRORS = TableSpec(
    "daily_errors",
    "instrument_id bigint, model_name string, forecast_day date, id bigint, error double",
    ("instrument_id", "model_name", "forecast_day"),
    year_month("forecast_day"),
)
MONTHLY_ERRORS = TableSpec(
    "monthly_errors",
    "instrument_id bigint, model_name string, month date, n_scored bigint, total_error double",
    ("instrument_id", "model_name", "month"),
)
MODEL_ALERTS = TableSpec(
    "model_alerts",
    "instrument_id bigint, model_name string, n_scored bigint, mape double, threshold double, is_alert boolean",
    ("instrument_id", "model_name"),
)
