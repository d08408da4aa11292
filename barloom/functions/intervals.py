"""Bar intervals and their expected time slots. The SQL expressions read the ``bar_interval`` column."""

from __future__ import annotations

from collections.abc import Mapping

from barloom.functions.columns import comma_join, string_literals
from barloom.functions.times import DAY_SECONDS, MIN_TIMESTAMP, MAX_TIMESTAMP, utc_date

# Minutes per bar.
INTRADAY_MINUTES = {
    "1m": 1,
    "2m": 2,
    "5m": 5,
    "15m": 15,
    "30m": 30,
    "60m": 60,
    "90m": 90,
    "1h": 60,
}
# The calendar period covered by one bar, and the minimum number of days in each period.
PERIODS = {"1d": "day", "5d": "week", "1wk": "week", "1mo": "month", "3mo": "quarter"}
PERIOD_DAYS = {"day": 1, "week": 7, "month": 28, "quarter": 90}
INTERVALS = (*INTRADAY_MINUTES, *PERIODS)
DAILY = "1d"
# The partition prefix shared by all unknown intervals.
_OTHER_INTERVAL = "other"


def _lookup_by_interval(mapping: Mapping[str, object]) -> str:
    return (
        "map("
        + comma_join(f"'{interval}', {value!r}" for interval, value in mapping.items())
        + ")[bar_interval]"
    )


IS_KNOWN_INTERVAL = f"bar_interval IN ({string_literals(INTERVALS)})"
IS_INTRADAY = f"bar_interval IN ({string_literals(INTRADAY_MINUTES)})"
IS_DAILY = f"bar_interval = '{DAILY}'"

# The minimum time between two slots. Unknown intervals default to daily.
_INTRADAY_SECONDS = {
    interval: minutes * 60 for interval, minutes in INTRADAY_MINUTES.items()
}
_INTRADAY_SECONDS |= {
    interval: PERIOD_DAYS[period] * DAY_SECONDS for interval, period in PERIODS.items()
}
STEP_SECONDS = f"coalesce({_lookup_by_interval(_INTRADAY_SECONDS)}, {DAY_SECONDS}L)"
STEP_MICROS = f"({STEP_SECONDS} * 1000000)"
# Null for an intraday interval.
PERIOD = _lookup_by_interval(PERIODS)

# A session's intraday grid runs from market_open (inclusive) to market_close (exclusive).
BARS_PER_SESSION = f"((unix_micros(market_close) - unix_micros(market_open) - 1) DIV {STEP_MICROS} + 1)"
MICROS_SINCE_OPEN = "(unix_micros(date_time) - unix_micros(market_open))"
IS_ON_GRID = f"{MICROS_SINCE_OPEN} % {STEP_MICROS} = 0"


def period_start(date: str, period: str) -> str:
    """Truncate ``date`` to the start of its period; weeks start on Monday. A null period leaves it unchanged."""
    return f"IF({period} != 'day', trunc({date}, {period}), {date})"


def year_month(date: str) -> str:
    """Format a date as year and month, such as ``2025-03``."""
    return f"left(string({date}), 7)"


def bar_partition(interval: str = "bar_interval", instant: str = "date_time") -> str:
    """Return a bar's partition: monthly (``5m-2025-03``), yearly for 15m to 1d (``1d-2025``), otherwise by decade.

    Within an interval, partition names sort chronologically.
    """
    date = utc_date(f"least(greatest({instant}, {MIN_TIMESTAMP}), {MAX_TIMESTAMP})")
    monthly_partitioned = [
        name for name, minutes in INTRADAY_MINUTES.items() if minutes < 15
    ]
    date_length = f"""CASE WHEN {interval} IN ({string_literals(monthly_partitioned)}) THEN 7
        WHEN {interval} IN ({string_literals([*INTRADAY_MINUTES, DAILY])}) THEN 4 ELSE 3 END"""
    prefix = f"IF({interval} IN ({string_literals(INTERVALS)}), {interval}, '{_OTHER_INTERVAL}')"
    return f"concat({prefix}, '-', left(string({date}), {date_length}))"


def partition_prefix(interval: str) -> str:
    """Return the prefix shared by all :func:`bar_partition` names for an interval."""
    return f"{interval if interval in INTERVALS else _OTHER_INTERVAL}-"
