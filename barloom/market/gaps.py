"""Detect gaps across the whole store by checking it against a trading calendar.

Bars are first reduced to one row per series and session, so every later join and window is bounded by the
length of the calendar, regardless of how many bars a series has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate
from barloom.functions.intervals import (
    BARS_PER_SESSION,
    IS_DAILY,
    IS_INTRADAY,
    IS_ON_GRID,
    MICROS_SINCE_OPEN,
    STEP_MICROS,
)
from barloom.functions.times import add_micros, utc_date
from barloom.market.calendars import (
    DEFAULT_CALENDAR,
    SESSION_DAYS,
    with_session_sequence,
    filter_to_sessions,
    join_sessions,
    with_calendar,
    with_day_range,
)
from barloom.market.feed import filter_valid_rows
from barloom.market.instruments import with_instrument_id
from barloom.operators.ranking import last_per_key
from barloom.schemas import PRICES, SERIES_KEY

_INSTRUMENT_DAY = ["instrument_id", "session_date"]
_ALL_STEPS = f"sequence(0L, {BARS_PER_SESSION} - 1)"


def _daily_bars_with_session_date(bars: DataFrame) -> DataFrame:
    return add_columns(bars.filter(IS_DAILY), session_date=utc_date("date_time"))


def get_days_with_bars(bars: DataFrame) -> DataFrame:
    """Return the distinct UTC dates, as ``session_date``, on which each instrument has a daily bar."""
    return _daily_bars_with_session_date(bars).select(*_INSTRUMENT_DAY).distinct()


def _get_expected_days(
    prices: DataFrame, sessions: DataFrame, calendar: str
) -> DataFrame:
    """Return the sessions from each instrument's first daily bar through its last."""
    day_ranges = aggregate(
        _daily_bars_with_session_date(prices),
        ["instrument_id"],
        first_day="min(session_date)",
        last_day="max(session_date)",
    )
    return join_sessions(
        with_calendar(day_ranges, calendar), with_session_sequence(sessions)
    ).select(*_INSTRUMENT_DAY, "session_number")


def find_missing_days(
    prices: DataFrame, sessions: DataFrame, calendar: str = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the sessions within each daily series' date range that have no bar on that UTC date."""
    return _get_expected_days(prices, sessions, calendar).join(
        get_days_with_bars(prices), _INSTRUMENT_DAY, "left_anti"
    )


def align_to_calendar(
    prices: DataFrame, sessions: DataFrame, calendar: str = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per session of each daily series. Missing sessions get forward-filled prices and zero volume."""
    daily_bars = last_per_key(
        _daily_bars_with_session_date(prices), _INSTRUMENT_DAY, ["date_time"]
    )
    window = "OVER (PARTITION BY instrument_id ORDER BY session_date ROWS UNBOUNDED PRECEDING)"
    return (
        _get_expected_days(prices, sessions, calendar)
        .join(daily_bars, _INSTRUMENT_DAY, "left")
        .selectExpr(
            *_INSTRUMENT_DAY,
            *(f"last({price}, true) {window} AS {price}" for price in PRICES),
            "coalesce(volume, 0) AS volume",
            "date_time IS NULL AS is_filled",
        )
    )


def plan_backfill(
    missing_days: DataFrame, feed: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Group :func:`find_missing_days` output into runs of consecutive sessions, counting those the feed can fill."""
    feed_days = add_columns(
        get_days_with_bars(with_instrument_id(filter_valid_rows(feed), instruments)),
        in_feed="true",
    )
    runs = add_columns(
        missing_days.join(feed_days, _INSTRUMENT_DAY, "left"),
        run="session_number - row_number() OVER (PARTITION BY instrument_id ORDER BY session_number)",
    )
    return aggregate(
        runs,
        ["instrument_id", "run"],
        first_session="min(session_date)",
        last_session="max(session_date)",
        n_sessions="count(*)",
        n_in_feed="count(in_feed)",
    ).drop("run")


def _build_session_grids(
    prices: DataFrame, sessions: DataFrame, calendar: str
) -> DataFrame:
    """Return one row per intraday series and overlapping session, with the grid steps that have a bar as ``filled``."""
    series_bounds = aggregate(
        prices.filter(IS_INTRADAY),
        SERIES_KEY,
        range_start="min(date_time)",
        range_end="max(date_time)",
    )
    # Session dates are in exchange local time, so match each session on the first UTC date it shares with the series.
    session_days = add_columns(sessions, day=f"explode({SESSION_DAYS})")
    overlapping_sessions = join_sessions(
        with_day_range(with_calendar(series_bounds, calendar)), session_days, "day"
    ).filter(f"day = greatest(first_day, {utc_date('market_open')})")
    key_cols = [*SERIES_KEY, "session_date"]
    on_grid_bars = filter_to_sessions(prices, sessions, calendar).filter(IS_ON_GRID)
    filled_steps = aggregate(
        on_grid_bars,
        key_cols,
        filled=f"collect_set({MICROS_SINCE_OPEN} DIV {STEP_MICROS})",
    )
    return add_columns(
        overlapping_sessions.join(filled_steps, key_cols, "left"),
        filled="coalesce(filled, array())",
    )


def find_missing_times(
    prices: DataFrame, sessions: DataFrame, calendar: str = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the grid timestamps that have no bar, between each intraday series' first and last bar."""
    return _explode_grid_times(
        _build_session_grids(prices, sessions, calendar),
        f"array_except({_ALL_STEPS}, filled)",
    )


def get_expected_times(
    prices: DataFrame, sessions: DataFrame, calendar: str = DEFAULT_CALENDAR
) -> DataFrame:
    """Return all grid timestamps between each intraday series' first and last bar."""
    return _explode_grid_times(
        _build_session_grids(prices, sessions, calendar), _ALL_STEPS
    )


def _explode_grid_times(grids: DataFrame, steps_expr: str) -> DataFrame:
    grid_steps = add_columns(grids, step=f"explode({steps_expr})")
    grid_times = add_columns(
        grid_steps, date_time=add_micros("market_open", f"step * {STEP_MICROS}")
    )
    return grid_times.filter("date_time BETWEEN range_start AND range_end").select(
        *SERIES_KEY, "date_time", "session_date"
    )
