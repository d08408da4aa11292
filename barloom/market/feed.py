"""Vendor feed processing: validation, deduplication, price adjustment and latest prices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampType

from barloom.functions.columns import add_columns, literal
from barloom.functions.intervals import IS_KNOWN_INTERVAL
from barloom.functions.numbers import double, finite_or_null
from barloom.functions.times import (
    DAY_MICROS,
    timestamp_literal,
    local_time,
    parse_timestamp,
    add_micros,
)
from barloom.market.instruments import IS_BAD_TICKER
from barloom.operators.pruning import PruningFilter
from barloom.operators.ranking import last_per_key
from barloom.schemas import (
    ACCEPTED_BARS,
    BAR_VALUES,
    FEED_BAR_KEY,
    FEED_SERIES_KEY,
    PRICE_TYPE,
    PRICES,
    REJECTED_BARS,
)
from barloom.session import materialize, run_concurrently
from barloom.sources.tables import require_columns
from barloom.sources.warehouse import Warehouse

# Magnitudes at which values overflow the store's column types.
PRICE_LIMIT = 1e14
VOLUME_LIMIT = 2.0**63

# Sort order for deduplication: the last delivery of each bar is kept.
DELIVERY_ORDER = ("fetched_at", "feed_id")

_PRICES_WITHIN_LIMIT = " AND ".join(
    f"abs({price}) < {double(PRICE_LIMIT)}" for price in PRICES
)
_REJECT_REASON = f"""CASE
    WHEN {IS_BAD_TICKER} THEN 'bad_ticker'
    WHEN ({IS_KNOWN_INTERVAL}) IS NOT TRUE THEN 'bad_interval'
    WHEN date_time IS NULL THEN 'bad_time'
    WHEN ({_PRICES_WITHIN_LIMIT}) IS NOT TRUE THEN 'bad_price'
    WHEN abs(volume) >= {double(VOLUME_LIMIT)} AND NOT isnan(volume) THEN 'bad_volume'
END"""


def download_to_feed(
    download: DataFrame, ticker: str, interval: str, fetched_at: datetime
) -> DataFrame:
    """Convert a download in the vendor's format to the feed schema.

    The first column is the timestamp (UTC if it has no time zone). ``Open``, ``High``, ``Low``, ``Close``, ``Volume``
    and an optional ``Adj Close`` are matched case-insensitively, and other columns are dropped.
    """
    normalized = download.toDF(
        "bar_time", *(name.lower().replace(" ", "_") for name in download.columns[1:])
    )
    require_columns(normalized.columns, BAR_VALUES, "The download")
    is_timestamp = isinstance(normalized.schema["bar_time"].dataType, TimestampType)
    feed = normalized.selectExpr(
        f"{literal(ticker)} AS ticker",
        f"{literal(interval)} AS bar_interval",
        f"string({local_time('bar_time', literal('UTC')) if is_timestamp else 'bar_time'}) AS bar_time",
        *(
            f"double({name if name in normalized.columns else 'NULL'}) AS {name}"
            for name in (*BAR_VALUES, "adj_close")
        ),
        f"{timestamp_literal(fetched_at)} AS fetched_at",
    )
    return add_columns(feed, feed_id="xxhash64(*)")


def _with_date_time(feed: DataFrame) -> DataFrame:
    """Parse a raw feed's ``bar_time`` string into ``date_time``. A landed feed already has that column."""
    return (
        add_columns(feed, date_time=parse_timestamp("bar_time"))
        if "bar_time" in feed.columns
        else feed
    )


def filter_keyed_rows(feed: DataFrame) -> DataFrame:
    """Return the rows with a complete bar key, valid or not, with ``date_time`` and an upper-case ticker."""
    return add_columns(_with_date_time(feed), ticker="upper(ticker)").dropna(
        subset=FEED_BAR_KEY
    )


def prefilter_by_ranges(feed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Prune most feed rows that match none of ``ranges``. For a landed feed, they are skipped at scan time."""
    pruning_filter = PruningFilter.by(ranges, FEED_SERIES_KEY)
    is_raw = "bar_time" in feed.columns
    return pruning_filter.of_series(
        add_columns(feed, ticker="upper(ticker)")
        if is_raw
        else pruning_filter.in_spans(feed)
    )


def validate_feed(feed: DataFrame) -> DataFrame:
    """Add ``date_time`` and a rejection ``reason``, which is null for valid rows."""
    require_columns(feed.columns, BAR_VALUES, "The feed")
    return add_columns(_with_date_time(feed), reason=_REJECT_REASON)


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that pass validation, with ``date_time`` and an upper-case ticker."""
    return add_columns(
        validate_feed(feed).filter("reason IS NULL"), ticker="upper(ticker)"
    ).drop("reason")


def get_latest_valid_bars(feed: DataFrame) -> DataFrame:
    """Return the latest valid delivery of each bar, cast to the store's types.

    Those types are wider, so the cast is applied after deduplication.
    """
    return last_per_key(
        filter_valid_rows(feed), FEED_BAR_KEY, DELIVERY_ORDER
    ).selectExpr(
        *FEED_BAR_KEY,
        *(f"CAST({price} AS {PRICE_TYPE}) AS {price}" for price in PRICES),
        "bigint(nanvl(volume, NULL)) AS volume",
        *DELIVERY_ORDER,
        "is_adjusted" if "is_adjusted" in feed.columns else "false AS is_adjusted",
    )


def get_latest_delivered_bars(feed: DataFrame) -> DataFrame:
    """Return the latest delivery of each bar with a complete key, valid or not. NaN and infinities become null."""
    value_exprs = (f"{finite_or_null(column)} AS {column}" for column in BAR_VALUES)
    keyed_bars = filter_keyed_rows(feed).selectExpr(
        *FEED_BAR_KEY, *value_exprs, *DELIVERY_ORDER
    )
    return last_per_key(keyed_bars, FEED_BAR_KEY, DELIVERY_ORDER).drop(*DELIVERY_ORDER)


def quarantine_rejects(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append invalid rows and their rejection reasons to the rejected bars table, skipping duplicates."""
    rejected_table = warehouse.table(REJECTED_BARS)
    rejected_table.append(
        rejected_table.unseen(
            validate_feed(feed).filter("reason IS NOT NULL")
        ).distinct()
    )


def split_and_write_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert accepted and rejected rows into separate tables.

    Returns ``feed_id``, ``date_time`` and ``reason`` for all rows in both tables.
    """
    validated_feed = materialize(validate_feed(feed.distinct()))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(ACCEPTED_BARS).merge(
            validated_feed.filter("reason IS NULL")
        ),
        lambda: warehouse.table(REJECTED_BARS).merge(
            validated_feed.filter("reason IS NOT NULL")
        ),
    )
    written_bars = warehouse.read(REJECTED_BARS).unionByName(
        warehouse.read(ACCEPTED_BARS), allowMissingColumns=True
    )
    return written_bars.select("feed_id", "date_time", "reason")


def adjust_for_actions(feed: DataFrame) -> DataFrame:
    """Adjust prices for splits and dividends by scaling them by ``factor``, the ratio of adjusted close to close.

    The result is still a feed, so it can be synced to maintain a store of adjusted prices.
    """
    feed_with_factor = add_columns(
        feed,
        factor=finite_or_null(
            f"try_divide({finite_or_null('adj_close')}, {finite_or_null('close')})"
        ),
    )
    price_exprs = {price: finite_or_null(f"{price} * factor") for price in PRICES}
    return add_columns(
        feed_with_factor,
        volume=finite_or_null("volume"),
        is_adjusted="true",
        **price_exprs,
    )


def adjust_if_requested(feed: DataFrame, adjusted: bool) -> DataFrame:
    """Adjust the feed's prices if ``adjusted`` is true. A store should always be loaded with the same setting."""
    return adjust_for_actions(feed) if adjusted else feed


def latest_prices(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the close of each instrument's latest one-minute bar.

    The time and price are null if the instrument has no such bar within a day of the feed's latest one.
    """
    minute_bars = filter_valid_rows(feed.filter("bar_interval = '1m'"))
    latest_bars = last_per_key(minute_bars, ["ticker"], ["date_time", *DELIVERY_ORDER])
    cutoff = minute_bars.selectExpr(add_micros("max(date_time)", -DAY_MICROS)).scalar()
    recent_prices = latest_bars.filter(col("date_time") >= cutoff).selectExpr(
        "ticker", "date_time", "close AS price"
    )
    return instruments.join(recent_prices, "ticker", "left").selectExpr(
        "id AS instrument_id", "ticker", "date_time", "price"
    )
