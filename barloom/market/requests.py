"""Price requests: defaults, validation, and batch lookups with a single range join."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import add_columns, literal, string_literals
from barloom.functions.intervals import DAILY, IS_KNOWN_INTERVAL
from barloom.functions.times import (
    timestamp_literal,
    is_period,
    local_time,
    subtract_period,
    zone_names,
)
from barloom.market.calendars import DEFAULT_CALENDAR
from barloom.market.feed import prefilter_by_ranges, get_latest_delivered_bars
from barloom.market.instruments import IS_BAD_TICKER, with_instrument_id
from barloom.operators.ranges import join_ranges
from barloom.schemas import BAR_VALUES, FEED_SERIES_KEY, SERIES_KEY
from barloom.session import materialize

DEFAULT_ZONE = "UTC"
# The vendor's lookback period when a request has neither a start nor a period.
DEFAULT_FEED_PERIOD = "1y"

RANGE_COLUMNS = ("range_start", "range_end")


def create_request(
    spark: SparkSession,
    ticker: str,
    interval: str = DAILY,
    start: datetime | None = None,
    end: datetime | None = None,
    period: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Create a DataFrame with a single price request made at ``now``. Naive datetimes are treated as UTC."""
    request = spark.range(1, numPartitions=1).selectExpr(
        f"{literal(ticker)} AS ticker",
        f"{literal(interval)} AS bar_interval",
        f"timestamp({timestamp_literal(start) if start else 'NULL'}) AS start_time",
        f"timestamp({timestamp_literal(end) if end else 'NULL'}) AS end_time",
        f"{literal(period or '')} AS period_text",
        "string(NULL) AS calendar_name",
        "string(NULL) AS zone_name",
        f"{timestamp_literal(now or datetime.now(UTC))} AS requested_at",
    )
    return add_columns(request, request_id="xxhash64(*)")


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults, add a validation ``status``, and compute the time range of each ``ok`` request."""
    with_defaults = add_columns(
        requests,
        ticker="upper(ticker)",
        bar_interval=f"coalesce(bar_interval, '{DAILY}')",
        calendar_name=f"coalesce(calendar_name, '{DEFAULT_CALENDAR}')",
        zone_name=f"coalesce(zone_name, '{DEFAULT_ZONE}')",
        period_text="nullif(period_text, '')",
    )
    with_status = add_columns(
        with_defaults,
        status=f"""CASE
            WHEN period_text IS NOT NULL AND coalesce(start_time, end_time) IS NOT NULL THEN 'conflict'
            WHEN NOT {is_period("period_text")} THEN 'bad_period'
            WHEN {IS_BAD_TICKER} THEN 'bad_ticker'
            WHEN NOT {IS_KNOWN_INTERVAL} THEN 'bad_interval'
            WHEN zone_name NOT IN ({string_literals(zone_names(requests.sparkSession))}) THEN 'bad_zone'
            ELSE 'ok' END""",
    )
    period_start = subtract_period("requested_at", "period_text")
    return add_columns(
        with_status,
        range_start=f"IF(status = 'ok', IF(period_text IS NULL, start_time, {period_start}), NULL)",
        range_end="IF(status = 'ok', IF(period_text IS NULL, end_time, requested_at), NULL)",
    ).drop("start_time", "end_time", "period_text")


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the resolved requests with status ``ok``, materialized so that later filters do not rerun validation."""
    return (
        materialize(resolve_requests(requests)).filter("status = 'ok'").drop("status")
    )


def scan_store(
    valid_requests: DataFrame, instruments: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the stored bars for each valid request, with ``local_time`` in its time zone and ``is_adjusted``."""
    ranges = with_instrument_id(valid_requests, instruments).selectExpr(
        "request_id", *SERIES_KEY, *RANGE_COLUMNS, "zone_name"
    )
    return join_ranges(ranges, prices, SERIES_KEY, "request_id").selectExpr(
        "request_id",
        "date_time",
        f"{local_time('date_time', 'zone_name')} AS local_time",
        *BAR_VALUES,
        "is_adjusted IS TRUE AS is_adjusted",
    )


def get_feed_ranges(valid_requests: DataFrame) -> DataFrame:
    """Return each valid request's feed range. The end defaults to the request time, the start to a year before the end."""
    with_range_end = add_columns(
        valid_requests, range_end="coalesce(range_end, requested_at)"
    )
    default_start = subtract_period("range_end", literal(DEFAULT_FEED_PERIOD))
    return with_range_end.selectExpr(
        "request_id",
        *FEED_SERIES_KEY,
        f"coalesce(range_start, {default_start}) AS range_start",
        "range_end",
    )


def scan_feed(valid_requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the vendor's bars for each valid request."""
    ranges = materialize(get_feed_ranges(valid_requests))
    matched_bars = join_ranges(
        ranges,
        materialize(get_latest_delivered_bars(prefilter_by_ranges(feed, ranges))),
        FEED_SERIES_KEY,
        "request_id",
    )
    return matched_bars.selectExpr("request_id", "date_time", *BAR_VALUES)
