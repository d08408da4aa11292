"""Bulk lookup, create, update and delete operations on the instrument table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row

from barloom.functions.columns import (
    add_columns,
    aggregate,
    comma_join,
    literal,
    string_literals,
)
from barloom.operators.pruning import KeyFilter
from barloom.operators.ranking import first_per_key, add_global_row_number
from barloom.operators.skew import salted_join, broadcast_or_salted_join
from barloom.schemas import INSTRUMENTS, PREDICTIONS, PRICE_DATA, REJECTED_CHANGES
from barloom.session import run_concurrently
from barloom.sources.warehouse import Warehouse

# Maximum length, in characters, of a ticker and of each descriptive field.
MAX_TICKER_LENGTH = 16
MAX_FIELD_LENGTHS = {
    "company_name": 512,
    "sector": 512,
    "industry": 512,
    "currency": 8,
    "country": 64,
}

IS_BAD_TICKER = (
    f"coalesce(length(upper(ticker)), 0) NOT BETWEEN 1 AND {MAX_TICKER_LENGTH}"
)

_CHANGE_ORDER = ("changed_at", "change_id")
_MAX_FIELD_LENGTH_EXPR = (
    "map("
    + comma_join(f"'{name}', {limit}" for name, limit in MAX_FIELD_LENGTHS.items())
    + ")[field.field_name]"
)
_FIELD_ERROR_CASES = f"""
    WHEN exists(field_values, field -> coalesce(field.field_name, '') NOT IN ({string_literals(MAX_FIELD_LENGTHS)}))
        THEN 'unknown_field'
    WHEN exists(field_values, field -> length(field.field_value) > {_MAX_FIELD_LENGTH_EXPR}) THEN 'value_too_long'"""


def _field_entry_expr(field_name: str) -> str:
    """Return a SQL expression for a change's entry for ``field_name``, which is null if the change omits the field."""
    return f"get(filter(field_values, field -> field.field_name = '{field_name}'), 0)"


def _join_instruments(
    df: DataFrame, instruments: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join the id-to-ticker lookup. One instrument may dominate ``df``, so broadcast if small and salt otherwise."""
    lookup = instruments.selectExpr("id AS instrument_id", "ticker")
    salt_cols = [
        name
        for name in ("date_time", "request_id", "forecast_day")
        if name in df.columns
    ]
    return broadcast_or_salted_join(
        df, lookup, lookup.count(), [join_key], salt_cols or df.columns, how
    )


def with_instrument_id(
    df: DataFrame, instruments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``instrument_id`` of each row's upper-case ``ticker``."""
    return _join_instruments(df, instruments, "ticker", how)


def with_ticker(df: DataFrame, instruments: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``ticker`` of each row's ``instrument_id``."""
    return _join_instruments(df, instruments, "instrument_id", how)


def find_instrument(instruments: DataFrame, key: int | str) -> Row | None:
    """Return the instrument with the given id or case-insensitive ticker, or ``None`` if there is no match."""
    return instruments.filter(
        f"id = {key}" if isinstance(key, int) else f"ticker = upper({literal(key)})"
    ).first()


def list_instruments(instruments: DataFrame, limit: int | None = None) -> DataFrame:
    """Return instruments with a ``list_position`` assigned in id order. A limit of ``None`` or 0 returns all."""
    selected = instruments.orderBy("id").limit(limit) if limit else instruments
    numbered = add_global_row_number(
        selected, ["id"], "list_position", selected.count()
    )
    return numbered.selectExpr("list_position", *instruments.columns)


def look_up_tickers(instruments: DataFrame, *ticker_dfs: DataFrame) -> DataFrame:
    """Count each ticker's occurrences in ``ticker_dfs``, ignoring case, and add instrument details where known."""
    tickers = reduce(
        DataFrame.union, (df.selectExpr("upper(ticker) AS ticker") for df in ticker_dfs)
    )
    counts = aggregate(
        tickers.filter("ticker IS NOT NULL"), ["ticker"], n_mentions="count(*)"
    )
    instrument_details = instruments.selectExpr(
        "ticker", "id AS instrument_id", "company_name", "currency"
    )
    return counts.join(instrument_details, "ticker", "left")


def register_tickers(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Create an instrument for each unknown upper-case ``ticker`` in ``df``. Returns the instrument table."""
    _insert_new_instruments(warehouse, df.select("ticker").distinct())
    return warehouse.read(INSTRUMENTS)


def _insert_new_instruments(warehouse: Warehouse, candidates: DataFrame) -> Column:
    table = warehouse.table(INSTRUMENTS)
    return table.append_with_ids(
        candidates.join(table.read(), "ticker", "left_anti"), ["ticker"]
    )


def _quarantine_rejected_changes(
    warehouse: Warehouse, validated_changes: DataFrame
) -> None:
    warehouse.table(REJECTED_CHANGES).merge(
        validated_changes.filter("reason IS NOT NULL")
    )


def create_instruments(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply the first valid ``create`` change for each ticker, leaving existing instruments unchanged.

    Returns the instrument table, with ``is_new`` flagging the inserted rows.
    """
    validated_changes = add_columns(
        changes.filter("change_kind = 'create'"),
        reason=f"CASE WHEN {IS_BAD_TICKER} THEN 'bad_ticker' {_FIELD_ERROR_CASES} END",
    )
    field_exprs = {
        name: f"{_field_entry_expr(name)}.field_value" for name in MAX_FIELD_LENGTHS
    }
    accepted_changes = add_columns(
        validated_changes.filter("reason IS NULL"),
        ticker="upper(ticker)",
        **field_exprs,
    )
    candidates = first_per_key(accepted_changes, ["ticker"], _CHANGE_ORDER).select(
        "ticker", *field_exprs
    )
    is_new, _ = run_concurrently(
        warehouse.spark,
        lambda: _insert_new_instruments(warehouse, candidates),
        lambda: _quarantine_rejected_changes(warehouse, validated_changes),
    )
    return warehouse.read(INSTRUMENTS).withColumn("is_new", is_new)


def update_instruments(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply ``update`` changes. Each field takes its value from the latest valid change that sets it; null clears it.

    Returns the instrument table, with the number of accepted changes as ``n_patches``.
    """
    table = warehouse.table(INSTRUMENTS)
    instruments = table.read()
    known_ids = instruments.selectExpr("id AS instrument_id", "true AS is_known")
    validated_changes = add_columns(
        changes.filter("change_kind = 'update'").join(
            known_ids, "instrument_id", "left"
        ),
        reason=f"CASE WHEN is_known IS NULL THEN 'unknown_instrument' {_FIELD_ERROR_CASES} END",
    )
    latest_entry_exprs = {
        f"new_{name}": f"""max(struct({comma_join(_CHANGE_ORDER)}, {_field_entry_expr(name)} AS entry))
            FILTER (WHERE {_field_entry_expr(name)} IS NOT NULL)"""
        for name in MAX_FIELD_LENGTHS
    }
    accepted_changes = add_columns(
        validated_changes.filter("reason IS NULL"), id="instrument_id"
    )
    patches = aggregate(
        accepted_changes, ["id"], n_patches="count(*)", **latest_entry_exprs
    )
    updated_instruments = add_columns(
        instruments.join(patches, "id"),
        **{
            name: f"IF(new_{name} IS NULL, {name}, new_{name}.entry.field_value)"
            for name in MAX_FIELD_LENGTHS
        },
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.merge(updated_instruments),
        lambda: _quarantine_rejected_changes(warehouse, validated_changes),
    )
    instruments_with_counts = table.read().join(
        patches.select("id", "n_patches"), "id", "left"
    )
    return add_columns(instruments_with_counts, n_patches="coalesce(n_patches, 0)")


def delete_instruments(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply ``delete`` changes to instruments and their bars. Predictions are retained.

    Returns, for each requested id, the number of instruments and bars deleted and of predictions still referencing it.
    """
    ids_to_delete = (
        changes.filter("change_kind = 'delete' AND instrument_id IS NOT NULL")
        .select("instrument_id")
        .distinct()
    )
    prune_by_ids = KeyFilter.of(ids_to_delete, "instrument_id").narrow
    dfs_by_metric = {
        "n_instruments": add_columns(warehouse.read(INSTRUMENTS), instrument_id="id"),
        "n_bars": prune_by_ids(warehouse.table(PRICE_DATA).read_for(ids_to_delete)),
        "n_predictions_left": prune_by_ids(warehouse.read(PREDICTIONS)),
    }
    # Delete bars first, so that a failure between the two writes cannot leave orphaned bars.
    warehouse.table(PRICE_DATA).merge(
        deletes=salted_join(
            dfs_by_metric["n_bars"], ids_to_delete, ["instrument_id"], ["date_time"]
        )
    )
    warehouse.table(INSTRUMENTS).merge(
        deletes=ids_to_delete.selectExpr("instrument_id AS id")
    )
    report = ids_to_delete
    for metric, df in dfs_by_metric.items():
        report = report.join(
            aggregate(df, ["instrument_id"], **{metric: "count(*)"}),
            "instrument_id",
            "left",
        )
    return report.fillna(0, list(dfs_by_metric))
