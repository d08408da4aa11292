"""Price store jobs that run on a directory of input tables. Jobs that write use a working copy."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from barloom.market import (
    calendars,
    coverage,
    feed,
    gaps,
    instruments,
    landing,
    profile,
    requests,
    resampling,
    store,
)
from barloom.market.changes import get_changes_since
from barloom.schemas import (
    BAR_VALUES,
    FEED_BARS,
    FORECAST_REQUESTS,
    INSTRUMENT_CHANGES,
    INSTRUMENTS,
    MARKET_SESSIONS,
    PRICE_DATA,
    PRICE_FILES,
    PRICE_REQUESTS,
    PURGE_REQUESTS,
)
from barloom.sources.csv_files import PriceFiles, load_price_files
from barloom.sources.tables import read_landed_feed, read_table, table_path
from barloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.get_valid_requests(read_table(spark, data_dir, PRICE_REQUESTS))


def _read_prices_and_sessions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, PRICE_DATA), read_table(
        spark, data_dir, MARKET_SESSIONS
    )


# Instruments


def instrument_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create instruments by ticker; existing rows are never overwritten."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    return instruments.create_instruments(warehouse, warehouse.read(INSTRUMENT_CHANGES))


def instrument_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch the descriptive fields of instruments; an explicit null clears a field."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    return instruments.update_instruments(warehouse, warehouse.read(INSTRUMENT_CHANGES))


def instrument_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete instruments and all their bars, and return the deleted row counts."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    return instruments.delete_instruments(warehouse, warehouse.read(INSTRUMENT_CHANGES))


def instrument_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every ticker referenced by feeds and requests. Unknown tickers are returned but not registered."""
    ticker_sources = (
        read_table(spark, data_dir, spec)
        for spec in (FEED_BARS, PRICE_REQUESTS, FORECAST_REQUESTS)
    )
    return instruments.look_up_tickers(
        read_table(spark, data_dir, INSTRUMENTS), *ticker_sources
    )


def instrument_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all instruments, numbered in id order."""
    return instruments.list_instruments(
        read_table(spark, data_dir, INSTRUMENTS), limit=0
    )


# Vendor feed and files


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every vendor row against the store's schema and report a rejection reason for each invalid row."""
    return feed.split_and_write_feed(
        Warehouse.working_copy(spark, data_dir), read_landed_feed(spark, data_dir)
    )


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust vendor prices for splits and dividends."""
    feed_rows = (
        read_table(spark, data_dir, FEED_BARS)
        .select("feed_id", "adj_close", *BAR_VALUES)
        .distinct()
    )
    return feed.adjust_for_actions(feed_rows).select("feed_id", "factor", *BAR_VALUES)


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest one-minute close from the last day of vendor data."""
    return feed.latest_prices(
        read_table(spark, data_dir, FEED_BARS), read_table(spark, data_dir, INSTRUMENTS)
    )


def csv_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV price files into typed bars, using each file's own header."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    return load_price_files(
        warehouse, PriceFiles.unpack(warehouse.read(PRICE_FILES))
    ).drop("line_number")


# Store updates


def price_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the vendor feed, register its unknown tickers and upsert its bars. Returns the merged store."""
    result = store.sync_prices(
        Warehouse.working_copy(spark, data_dir), table_path(data_dir, FEED_BARS)
    )
    logger.info("Inserted or replaced %d bars", result.n_affected)
    return result.store


def adjusted_price_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store of feed bars adjusted for splits and dividends. Rows without a factor are quarantined."""
    result = store.sync_prices(
        Warehouse.empty(spark), table_path(data_dir, FEED_BARS), adjusted=True
    )
    return result.store.drop("instrument_id")


def price_range_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only the requested series and ranges. Returns the store with a request count per bar."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    return store.sync_ranges(
        warehouse, warehouse.read(PRICE_REQUESTS), table_path(data_dir, FEED_BARS)
    ).store


def price_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per series, the bars that a sync would insert, replace, and replace with different values."""
    return store.preview_sync(
        *(
            read_table(spark, data_dir, spec)
            for spec in (FEED_BARS, INSTRUMENTS, PRICE_DATA)
        )
    )


def price_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested time ranges, and report the deleted and remaining bars per series."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    return store.purge_prices(warehouse, warehouse.read(PURGE_REQUESTS))


def store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the feed and apply the purges, then list inserted, revised and deleted bars with old and new values."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    start_version = warehouse.table(PRICE_DATA).version()
    store.sync_prices(warehouse, table_path(data_dir, FEED_BARS))
    # Only purge ids that existed before the sync: a request cannot refer to an instrument the sync just registered.
    existing_ids = read_table(spark, data_dir, INSTRUMENTS).selectExpr(
        "id AS instrument_id"
    )
    store.delete_ranges(
        warehouse,
        warehouse.read(PURGE_REQUESTS).join(existing_ids, "instrument_id", "left_semi"),
    )
    return get_changes_since(warehouse, start_version).drop("instrument_id")


def price_read_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve price requests from the store, first backfilling any range with gaps from the feed."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    bars = store.read_through(
        warehouse, warehouse.read(PRICE_REQUESTS), read_landed_feed(spark, data_dir)
    )
    return bars.drop("is_adjusted")


def adjusted_read_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`price_read_through`, but adjust backfilled bars for splits and dividends and flag them."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    landed_feed = read_landed_feed(spark, data_dir)
    return store.read_through(
        warehouse, warehouse.read(PRICE_REQUESTS), landed_feed, adjusted=True
    )


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored bars to coarser intervals."""
    return resampling.resample(read_table(spark, data_dir, PRICE_DATA))


# Price requests


def request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate price requests, apply their defaults and convert periods to time ranges."""
    return requests.resolve_requests(read_table(spark, data_dir, PRICE_REQUESTS)).drop(
        "requested_at"
    )


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the vendor's files and serve price requests directly from the feed."""
    landed_feed = landing.land_feed(
        Warehouse.empty(spark), table_path(data_dir, FEED_BARS)
    )
    return requests.scan_feed(_read_valid_requests(spark, data_dir), landed_feed)


def price_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve price requests from the store without backfilling, adding the local time in each request's time zone."""
    instrument_rows = read_table(spark, data_dir, INSTRUMENTS)
    prices = read_table(spark, data_dir, PRICE_DATA)
    return requests.scan_store(
        _read_valid_requests(spark, data_dir), instrument_rows, prices
    ).drop("is_adjusted")


def range_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for each price request, whether the store contains every bar expected by its calendar."""
    instrument_rows = read_table(spark, data_dir, INSTRUMENTS)
    ranges = instruments.with_instrument_id(
        _read_valid_requests(spark, data_dir), instrument_rows, "left"
    )
    range_coverage = coverage.check_coverage(
        ranges, *_read_prices_and_sessions(spark, data_dir), ["request_id"]
    )
    return range_coverage.select(
        "request_id", "n_bars", "n_expected", "n_missing", "covered"
    )


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading sessions in each requested range, falling back to weekdays if the calendar is unknown."""
    day_ranges = calendars.with_day_range(_read_valid_requests(spark, data_dir))
    days = calendars.join_sessions_or_weekdays(
        day_ranges, read_table(spark, data_dir, MARKET_SESSIONS)
    )
    return days.select("request_id", "session_date", "market_open", "market_close")


# Audits


def present_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct UTC dates on which each instrument has a daily bar."""
    return gaps.get_days_with_bars(read_table(spark, data_dir, PRICE_DATA))


def intraday_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar timestamps expected by the calendar within the time span of each intraday series."""
    return gaps.get_expected_times(*_read_prices_and_sessions(spark, data_dir))


def missing_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions for which a daily series has no bar."""
    return gaps.find_missing_days(*_read_prices_and_sessions(spark, data_dir)).drop(
        "session_number"
    )


def missing_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the expected intraday timestamps that have no bar."""
    return gaps.find_missing_times(*_read_prices_and_sessions(spark, data_dir))


def calendar_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every daily series to exactly one row per session, forward-filling prices across gaps."""
    return gaps.align_to_calendar(*_read_prices_and_sessions(spark, data_dir))


def backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group missing daily sessions into ranges to download, counting the sessions already in the landed feed."""
    missing = gaps.find_missing_days(*_read_prices_and_sessions(spark, data_dir))
    return gaps.plan_backfill(
        missing,
        read_table(spark, data_dir, FEED_BARS),
        read_table(spark, data_dir, INSTRUMENTS),
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volume outlier fences over the full history of each series, as a cheap outlier check."""
    return profile.compute_volume_fences(read_table(spark, data_dir, PRICE_DATA))


def approx_store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of instruments and instrument-days in the store, per bar interval and year."""
    return profile.estimate_store_coverage(read_table(spark, data_dir, PRICE_DATA))
