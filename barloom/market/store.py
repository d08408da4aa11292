"""Jobs that modify the price store: syncing a feed, backfilling gaps on demand, and purging ranges.

Each job writes instruments before bars and updates each table atomically, so it is safe to rerun if interrupted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate, comma_join
from barloom.market.coverage import check_coverage
from barloom.market.feed import (
    filter_valid_rows,
    prefilter_by_ranges,
    adjust_if_requested,
    quarantine_rejects,
    get_latest_valid_bars,
)
from barloom.market.instruments import register_tickers, with_instrument_id, with_ticker
from barloom.market.landing import ingest_feed_files
from barloom.market.requests import get_feed_ranges, resolve_requests, scan_store
from barloom.operators.pruning import prune_to_matching_bars
from barloom.operators.ranges import count_overlaps, semi_join_ranges
from barloom.schemas import (
    BAR_KEY,
    BAR_VALUES,
    FEED_BAR_KEY,
    FEED_SERIES_KEY,
    INSTRUMENTS,
    MARKET_SESSIONS,
    PRICE_DATA,
    REJECTED_REQUESTS,
    SERIES_KEY,
    SYNC_REPORTS,
)
from barloom.session import materialize, run_concurrently
from barloom.sources.tables import read_feed
from barloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SyncResult:
    """Result of a sync, with the number of bars inserted or replaced."""

    warehouse: Warehouse
    n_affected: int

    @property
    def store(self) -> DataFrame:
        """The current contents of the full store. The sync itself reads only the partitions it needs."""
        return read_stored_bars(self.warehouse)


@dataclass(frozen=True)
class RangeSyncResult:
    """Result of a range sync: bars upserted per request (``calls.n_affected``) and requests per bar (``asked.n_ranges``)."""

    warehouse: Warehouse
    calls: DataFrame
    asked: DataFrame

    @property
    def store(self) -> DataFrame:
        """The current contents of the full store, with the number of requests matching each bar as ``n_calls``."""
        stored_bars = read_stored_bars(self.warehouse)
        with_counts = stored_bars.join(
            self.asked.select(*FEED_BAR_KEY, "n_ranges"), list(FEED_BAR_KEY), "left"
        )
        return with_counts.selectExpr(
            *stored_bars.columns, "coalesce(n_ranges, 0) AS n_calls"
        )


def read_stored_bars(warehouse: Warehouse) -> DataFrame:
    """Read all stored bars with their tickers."""
    bars = with_ticker(warehouse.read(PRICE_DATA), warehouse.read(INSTRUMENTS))
    return bars.selectExpr("ticker", *BAR_KEY, *BAR_VALUES)


def upsert_bars(warehouse: Warehouse, latest_bars: DataFrame) -> int:
    """Upsert bars keyed by ticker, registering any new tickers. Returns the number of bars inserted or replaced."""
    latest_bars = materialize(latest_bars)
    bars_with_ids = with_instrument_id(
        latest_bars, register_tickers(warehouse, latest_bars)
    )
    return warehouse.table(PRICE_DATA).upsert(bars_with_ids)


def sync_feed(warehouse: Warehouse, feed: DataFrame) -> SyncResult:
    """Upsert the latest valid version of each bar into the store, and quarantine the invalid rows."""
    n_affected, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert_bars(warehouse, get_latest_valid_bars(feed)),
        lambda: quarantine_rejects(warehouse, feed),
    )
    return SyncResult(warehouse, n_affected)


def sync_prices(
    warehouse: Warehouse,
    feed_path: str,
    adjusted: bool = False,
    create_unknown: bool = True,
) -> SyncResult:
    """Sync the vendor bars that have landed at ``feed_path``.

    ``adjusted`` stores prices adjusted for splits and dividends; always use the same setting for a given store.
    If ``create_unknown`` is false, a valid bar with an unknown ticker raises ``ValueError`` before anything is written.
    """
    feed = read_feed(warehouse.spark, feed_path)
    if not create_unknown:
        unmatched_row = (
            filter_valid_rows(feed)
            .join(warehouse.read(INSTRUMENTS), "ticker", "left_anti")
            .select("ticker")
            .first()
        )
        if unmatched_row:
            raise ValueError(
                f"The feed has bars of unknown tickers, such as {unmatched_row.ticker!r}"
            )
    return sync_feed(warehouse, adjust_if_requested(feed, adjusted))


def _validate_and_register_requests(
    warehouse: Warehouse, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Quarantine invalid requests and register the tickers of valid ones. Returns the valid requests and instruments."""
    resolved = materialize(resolve_requests(requests))
    valid_requests = resolved.filter("status = 'ok'")
    instruments, _ = run_concurrently(
        warehouse.spark,
        lambda: register_tickers(warehouse, valid_requests),
        lambda: warehouse.table(REJECTED_REQUESTS).merge(
            resolved.filter("status != 'ok'")
        ),
    )
    return valid_requests, instruments


def sync_ranges(
    warehouse: Warehouse, requests: DataFrame, feed_path: str, adjusted: bool = False
) -> RangeSyncResult:
    """Sync only the tickers, intervals and ranges specified by the price requests in ``requests``.

    Every requested bar is upserted, whether or not its range has a gap. See ``requests.create_request`` for a single
    ticker. The bar count of each request is also written to ``sync_reports``. Only new feed files are parsed, and
    reads of the landed feed and the store are pruned to the partitions that the requests touch.
    """
    landed_feed = ingest_feed_files(warehouse, feed_path)
    valid_requests, instruments = _validate_and_register_requests(warehouse, requests)
    ranges = materialize(get_feed_ranges(valid_requests))
    latest_bars = get_latest_valid_bars(
        adjust_if_requested(
            prefilter_by_ranges(landed_feed.read_for(ranges), ranges), adjusted
        )
    )
    requested_bars, bar_counts = count_overlaps(
        latest_bars, ranges, FEED_SERIES_KEY, "request_id"
    )
    warehouse.table(PRICE_DATA).upsert(with_instrument_id(requested_bars, instruments))
    reports = warehouse.table(SYNC_REPORTS)
    reports.merge(add_columns(bar_counts, n_affected="n_bars"))
    return RangeSyncResult(
        warehouse,
        reports.read().join(valid_requests, "request_id", "left_semi"),
        requested_bars,
    )


def compare_with_store(
    latest_bars: DataFrame, instruments: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add ``instrument_id``, and the ``effect`` of upserting each bar: ``inserted``, ``changed`` or ``unchanged``."""
    values_struct = f"struct({comma_join(BAR_VALUES)})"
    # The join key includes interval and time, so the null ids of unknown tickers do not cause skew.
    joined = with_instrument_id(latest_bars, instruments, "left").join(
        prune_to_matching_bars(prices, latest_bars).selectExpr(
            *BAR_KEY, f"{values_struct} AS stored"
        ),
        list(BAR_KEY),
        "left",
    )
    effect = f"CASE WHEN stored IS NULL THEN 'inserted' WHEN stored <=> {values_struct} THEN 'unchanged' ELSE 'changed' END"
    return add_columns(joined, effect=effect).drop("stored")


def preview_sync(
    feed: DataFrame, instruments: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count, per series, the bars that a sync would insert, replace, and replace with different values."""
    return aggregate(
        compare_with_store(
            materialize(get_latest_valid_bars(feed)), instruments, prices
        ),
        FEED_SERIES_KEY,
        n_inserted="count_if(effect = 'inserted')",
        n_replaced="count_if(effect != 'inserted')",
        n_changed="count_if(effect = 'changed')",
        n_affected="count(*)",
    )


def get_latest_bars_in_ranges(feed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the latest valid bars that fall within any of ``ranges``, matching on ticker and interval."""
    ranges = materialize(ranges)
    return semi_join_ranges(
        materialize(get_latest_valid_bars(prefilter_by_ranges(feed, ranges))),
        ranges,
        FEED_SERIES_KEY,
    )


def read_requested_bars(warehouse: Warehouse, valid_requests: DataFrame) -> DataFrame:
    """Read the stored bars for each valid price request, pruning partitions by instrument and time range."""
    instruments = warehouse.read(INSTRUMENTS)
    return scan_store(
        valid_requests,
        instruments,
        warehouse.table(PRICE_DATA).read_for(
            with_instrument_id(valid_requests, instruments)
        ),
    )


def read_through(
    warehouse: Warehouse, requests: DataFrame, feed: DataFrame, adjusted: bool = False
) -> DataFrame:
    """Serve price requests from the store, first backfilling any requested range with gaps from the feed.

    A backfill upserts the whole range, overwriting bars already stored. Gaps that the feed cannot fill remain. With
    ``adjusted``, backfilled bars are adjusted for splits and dividends; ``is_adjusted`` flags adjusted bars in the
    result. Repeating a request for a range that still has a gap does not rewrite any data.
    """
    valid_requests, instruments = _validate_and_register_requests(warehouse, requests)
    prices = warehouse.table(PRICE_DATA)
    ranges = with_instrument_id(valid_requests, instruments)
    range_coverage = check_coverage(
        ranges, prices.read_for(ranges), warehouse.read(MARKET_SESSIONS), ["request_id"]
    )
    uncovered = range_coverage.filter("NOT covered")
    prices.upsert(
        materialize(
            with_instrument_id(
                get_latest_bars_in_ranges(
                    adjust_if_requested(feed, adjusted), uncovered
                ),
                instruments,
            )
        )
    )
    return read_requested_bars(warehouse, valid_requests)


def delete_ranges(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete the bars in the requested inclusive ranges, reading only their partitions. Returns counts per series."""
    table = warehouse.table(PRICE_DATA)
    ranges = requests.selectExpr(
        *SERIES_KEY, "start_time AS range_start", "end_time AS range_end"
    ).dropna()
    keys_to_delete = materialize(
        semi_join_ranges(table.read_for(ranges), ranges, SERIES_KEY).select(*BAR_KEY)
    )
    table.merge(deletes=keys_to_delete, is_cheap=True)
    return aggregate(keys_to_delete, SERIES_KEY, n_deleted="count(*)")


def purge_prices(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Run :func:`delete_ranges` and report deleted and remaining bars for every series stored before the purge."""
    deleted_counts = delete_ranges(warehouse, requests)
    time_span_aggs = {"first_kept": "min(date_time)", "last_kept": "max(date_time)"}
    remaining_stats = aggregate(
        warehouse.read(PRICE_DATA), SERIES_KEY, n_kept="count(*)", **time_span_aggs
    )
    return deleted_counts.join(remaining_stats, list(SERIES_KEY), "full").fillna(
        0, ["n_deleted", "n_kept"]
    )
