"""Trading calendars: build session tables and join date ranges and bars to their sessions.

A calendar has at most one row per day regardless of the store's size, so its window partitions stay small.
"""

from __future__ import annotations

from datetime import date, time

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, literal
from barloom.functions.intervals import IS_INTRADAY
from barloom.functions.times import local_to_timestamp, add_micros, utc_date

DEFAULT_CALENDAR = "NYSE"

# Bin size in days for the range join to sessions, so a short range is compared with only a few sessions.
_BLOCK_DAYS = 32

# SQL expression for the array of UTC dates on which a session is open.
SESSION_DAYS = (
    f"sequence({utc_date('market_open')}, {utc_date(add_micros('market_close', -1))})"
)


def _block(date_expr: str) -> str:
    return f"unix_date({date_expr}) DIV {_BLOCK_DAYS}"


def build_weekday_sessions(
    calendar: str,
    timezone: str,
    trading_hours: tuple[time, time],
    date_range: tuple[date, date],
    exceptions: DataFrame,
) -> DataFrame:
    """Build Monday-to-Friday sessions with the given local ``trading_hours`` over the inclusive ``date_range``.

    ``exceptions`` has a ``session_date`` and an ``early_close`` such as ``13:00:00``; a null close marks a holiday.
    """
    (open_time, close_time), (start_date, end_date) = trading_hours, date_range

    def timestamp_expr(time_expr: str) -> str:
        return local_to_timestamp(
            f"CAST(concat(session_date, ' ', {time_expr}) AS TIMESTAMP_NTZ)",
            literal(timezone),
        )

    offsets = exceptions.sparkSession.range((end_date - start_date).days + 1)
    dates = offsets.selectExpr(f"DATE '{start_date}' + int(id) AS session_date")
    flagged_dates = dates.join(
        add_columns(exceptions, is_holiday="early_close IS NULL"),
        "session_date",
        "left",
    )
    return flagged_dates.filter(
        "weekday(session_date) < 5 AND is_holiday IS NOT TRUE"
    ).selectExpr(
        f"{literal(calendar)} AS calendar_name",
        "session_date",
        f"{timestamp_expr(literal(str(open_time)))} AS market_open",
        f"{timestamp_expr(f'coalesce(early_close, {literal(str(close_time))})')} AS market_close",
    )


def with_calendar(df: DataFrame, calendar: str) -> DataFrame:
    """Set ``calendar_name`` to ``calendar`` on every row."""
    return add_columns(df, calendar_name=literal(calendar))


def with_day_range(ranges: DataFrame) -> DataFrame:
    """Add ``first_day`` and ``last_day``, the UTC dates of each time range's bounds."""
    return add_columns(
        ranges, first_day=utc_date("range_start"), last_day=utc_date("range_end")
    )


def with_session_sequence(sessions: DataFrame) -> DataFrame:
    """Add each session's ``session_number`` within its calendar and the date of the ``previous_session``."""
    window = "OVER (PARTITION BY calendar_name ORDER BY session_date)"
    return add_columns(
        sessions,
        session_number=f"row_number() {window}",
        previous_session=f"lag(session_date) {window}",
    )


def join_sessions(
    day_ranges: DataFrame, sessions: DataFrame, date_col: str = "session_date"
) -> DataFrame:
    """Join each range to the sessions of its calendar whose ``date_col`` is between ``first_day`` and ``last_day``."""
    # Clamp ranges to the bins that the sessions span, so an extreme bound does not explode into extra rows.
    ((min_block, max_block),) = sessions.selectExpr(
        *(f"coalesce({agg}({_block(date_col)}), 0)" for agg in ("min", "max"))
    ).collect()
    first_block = f"greatest({_block('first_day')}, {min_block})"
    last_block = f"least({_block('last_day')}, {max_block})"
    overlapping_ranges = day_ranges.filter(
        f"first_day <= last_day AND {first_block} <= {last_block}"
    )
    return (
        add_columns(
            overlapping_ranges, _block=f"explode(sequence({first_block}, {last_block}))"
        )
        .join(
            add_columns(sessions, _block=_block(date_col)), ["calendar_name", "_block"]
        )
        .filter(f"{date_col} BETWEEN first_day AND last_day")
        .drop("_block")
    )


def join_sessions_or_weekdays(day_ranges: DataFrame, sessions: DataFrame) -> DataFrame:
    """Like :func:`join_sessions`, but fall back to Monday-to-Friday sessions with null hours for unknown calendars."""
    unmatched_ranges = day_ranges.join(
        sessions.select("calendar_name").distinct(), "calendar_name", "left_anti"
    )
    days = add_columns(
        unmatched_ranges.filter("first_day <= last_day"),
        session_date="explode(sequence(first_day, last_day))",
    )
    weekdays = days.filter("weekday(session_date) < 5")
    return join_sessions(day_ranges, sessions).unionByName(
        weekdays, allowMissingColumns=True
    )


def filter_to_sessions(
    bars: DataFrame, sessions: DataFrame, calendar: str = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the intraday bars that start during market hours, joined to their session. ``bars`` may be a stream."""
    session_days = add_columns(
        sessions.filter(f"calendar_name = {literal(calendar)}"),
        _day=f"explode({SESSION_DAYS})",
    )
    return (
        add_columns(bars.filter(IS_INTRADAY), _day=utc_date("date_time"))
        .join(session_days, "_day")
        .filter("date_time >= market_open AND date_time < market_close")
        .drop("_day")
    )
