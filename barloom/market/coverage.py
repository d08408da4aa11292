"""Check whether the store contains every bar that a trading calendar expects in a time range.

A slot is a position where a bar is expected. Intraday intervals have one slot per step of a session's time grid.
Longer intervals have one per day, week, month or quarter that contains a session.

Joining ranges directly to bars would cost the number of ranges times their length. Instead, bars and filled slots are
pre-aggregated per time bucket. A range's interior buckets are counted from running totals (prefix sums), and only its
first and last buckets are counted bar by bar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barloom.functions.columns import (
    add_columns,
    aggregate,
    comma_join,
    string_literals,
)
from barloom.functions.intervals import (
    BARS_PER_SESSION,
    IS_ON_GRID,
    PERIOD,
    PERIOD_DAYS,
    STEP_SECONDS,
    period_start,
)
from barloom.functions.times import (
    DAY_SECONDS,
    MIN_TIMESTAMP,
    MAX_TIMESTAMP,
    utc_midnight,
    add_micros,
    utc_date,
)
from barloom.market.calendars import (
    SESSION_DAYS,
    with_session_sequence,
    join_sessions,
    with_day_range,
)
from barloom.operators.pruning import prune_bars
from barloom.operators.ranges import RANGES_PER_BUCKET
from barloom.operators.skew import (
    GroupSizes,
    broadcast_if_small,
    broadcast_or_salted_join,
)
from barloom.schemas import SERIES_KEY
from barloom.session import materialize, materialize_with_metrics

# Slots per bucket. A period can contain several bars, so period slots are deduplicated with a 64-bit bitmask.
_INTRADAY_SLOTS = 256
_PERIOD_SLOTS = 64

# Expected slots depend only on these columns, so they are computed once and shared across instruments.
_DAY_RANGE_KEY = ("calendar_name", "_interval", "first_day", "last_day")
# Counts are aggregated per bucket, and their running totals are partitioned by series and calendar.
_SERIES_CALENDAR_KEY = (*SERIES_KEY, "calendar_name")
_BUCKET_KEY = (*_SERIES_CALENDAR_KEY, "bucket")
_COUNT_EXPRS = {
    "bars": "count(date_time)",
    "slots": "count_if(on_grid) + bit_count(coalesce(bit_or(period_bit), 0))",
}
# Signed running totals at a span's two boundary buckets. Their sum is the count for the buckets strictly between them.
_SIGNED_COUNT_EXPRS = {
    name: f"IF(bucket = last, {name}_so_far - {name}, -{name}_so_far)"
    for name in _COUNT_EXPRS
}


def _slot_number(timestamp_expr: str) -> str:
    """Return a SQL expression for a slot number that increases with time and is constant within a period."""
    slot_start = f"IF(period IS NULL, {timestamp_expr}, {utc_midnight(period_start(utc_date(timestamp_expr), 'period'))})"
    return f"floor(unix_seconds({slot_start}) / step)"


def _bucket(slot_number: str) -> str:
    return (
        f"floor({slot_number} / IF(period IS NULL, {_INTRADAY_SLOTS}, {_PERIOD_SLOTS}))"
    )


def check_coverage(
    ranges: DataFrame, prices: DataFrame, sessions: DataFrame, range_key: Sequence[str]
) -> DataFrame:
    """Add ``n_bars``, ``n_expected``, ``n_missing`` and ``covered`` to ranges uniquely identified by ``range_key``.

    Each range has ``instrument_id`` (null if unknown), ``bar_interval``, ``calendar_name`` and inclusive bounds.
    It is covered if its calendar exists, both bounds are non-null, it contains a bar, and no expected slot is empty.
    """
    key_cols = list(range_key)
    interval_ranges = add_columns(ranges, step=STEP_SECONDS, period=PERIOD)
    calendars = sessions.selectExpr("calendar_name", "true AS has_calendar").distinct()
    day_ranges = add_columns(
        with_day_range(interval_ranges), _interval="nvl(bar_interval, '')"
    )
    expected_slots = broadcast_if_small(
        *materialize_with_metrics(_expected_slots(day_ranges, sessions), "count(*)")
    )
    enriched_ranges = materialize(
        day_ranges.join(expected_slots, list(_DAY_RANGE_KEY), "left").join(
            calendars, "calendar_name", "left"
        )
    )
    range_counts = enriched_ranges.join(
        _count_in_ranges(enriched_ranges, prices, sessions, key_cols), key_cols, "left"
    )
    return range_counts.fillna(0, ["n_bars", "n_expected", "n_filled"]).selectExpr(
        *ranges.columns,
        "n_bars",
        "n_expected",
        "n_expected - n_filled AS n_missing",
        """has_calendar IS NOT NULL AND range_start IS NOT NULL AND range_end IS NOT NULL
            AND n_bars > 0 AND n_filled = n_expected AS covered""",
    )


def _expected_slots(ranges: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the expected slot count and the slots' time bounds for each distinct date range that has sessions."""
    current_period_start = period_start("session_date", "period")
    # Adding 1.5 steps to a period's first day always gives a date in the next period.
    next_period_start = period_start(
        f"date_add({current_period_start}, int(1.5D * step / {DAY_SECONDS}))", "period"
    )
    is_already_counted = (
        f"previous_session >= greatest(first_day, {current_period_start})"
    )
    return aggregate(
        join_sessions(
            ranges.select(*_DAY_RANGE_KEY, "bar_interval", "step", "period").distinct(),
            with_session_sequence(sessions),
        ),
        _DAY_RANGE_KEY,
        n_expected=f"sum(IF(period IS NULL, {BARS_PER_SESSION}, IF({is_already_counted}, 0, 1)))",
        slots_start=f"min(IF(period IS NULL, market_open, {utc_midnight(current_period_start)}))",
        slots_end=add_micros(
            f"max(IF(period IS NULL, market_close, {utc_midnight(next_period_start)}))",
            -1,
        ),
    )


def _count_in_ranges(
    ranges: DataFrame, prices: DataFrame, sessions: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Count ``n_bars`` within each range's bounds, and ``n_filled`` slots within the part that its sessions span."""
    resolved_ranges = add_columns(
        ranges.filter("instrument_id IS NOT NULL"),
        calendar_name="IF(has_calendar, calendar_name, '')",
    )
    spans = resolved_ranges.selectExpr(
        *key_cols,
        *_SERIES_CALENDAR_KEY,
        "step",
        "period",
        f"""stack(2, 'bars', coalesce(range_start, {MIN_TIMESTAMP}), coalesce(range_end, {MAX_TIMESTAMP}),
            'slots', IF(n_expected > 0, greatest(range_start, slots_start), NULL), least(range_end, slots_end)
        ) AS (measure, since, until)""",
    ).filter("since <= until")
    bucketed_spans = add_columns(
        spans, first=_bucket(_slot_number("since")), last=_bucket(_slot_number("until"))
    )
    boundaries = add_columns(
        bucketed_spans, bucket="explode(array_distinct(array(first, last)))"
    )

    series_bounds = aggregate(
        spans,
        [*_SERIES_CALENDAR_KEY, "step", "period"],
        range_start="min(since)",
        range_end="max(until)",
    )
    scan_ranges, n_scan_ranges = materialize_with_metrics(series_bounds, "count(*)")
    candidate_bars = broadcast_or_salted_join(
        prune_bars(prices, scan_ranges),
        scan_ranges,
        n_scan_ranges,
        SERIES_KEY,
        ["date_time"],
    )
    bars = _mark_filled_slots(
        candidate_bars.filter("date_time BETWEEN range_start AND range_end"), sessions
    )
    # Most requests end at the current time, so a popular series' latest bucket is a hot key. Replicate it to avoid skew.
    group_sizes = GroupSizes.measure(boundaries, _BUCKET_KEY, RANGES_PER_BUCKET)
    boundary_bars = group_sizes.join(boundaries, bars, key_cols).filter(
        "date_time BETWEEN since AND until"
    )
    interior_counts = add_columns(
        group_sizes.join(
            boundaries.filter("first < last"),
            _running_totals(boundaries, bars),
            key_cols,
        ),
        **_SIGNED_COUNT_EXPRS,
    )
    boundary_counts = aggregate(
        boundary_bars, [*key_cols, "measure", "bucket"], **_COUNT_EXPRS
    ).drop("bucket")
    return aggregate(
        boundary_counts.unionByName(interior_counts.select(*boundary_counts.columns)),
        key_cols,
        n_bars="sum(IF(measure = 'bars', bars, 0))",
        n_filled="sum(IF(measure = 'slots', slots, 0))",
    )


def _running_totals(boundaries: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each bucket's counts and their running totals per series and calendar."""
    # Include boundary buckets even when they are empty, so that each has a running total to join to.
    bucket_counts = aggregate(
        bars.unionByName(boundaries.select(*_BUCKET_KEY), allowMissingColumns=True),
        _BUCKET_KEY,
        **_COUNT_EXPRS,
    )
    window = f"OVER (PARTITION BY {comma_join(_SERIES_CALENDAR_KEY)} ORDER BY bucket ROWS UNBOUNDED PRECEDING)"
    return add_columns(
        bucket_counts,
        **{f"{name}_so_far": f"sum({name}) {window}" for name in _COUNT_EXPRS},
    )


def _mark_filled_slots(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Assign each bar a ``bucket``, and set either ``on_grid`` or ``period_bit`` if it fills a slot of its calendar."""
    trading_hours = sessions.selectExpr(
        "calendar_name AS calendar",
        "'hours' AS unit",
        f"explode({SESSION_DAYS}) AS day",
        "market_open",
        "market_close",
    )
    trading_periods = (
        add_columns(sessions, unit=f"explode(array({string_literals(PERIOD_DAYS)}))")
        .selectExpr(
            "calendar_name AS calendar",
            "unit",
            f"{period_start('session_date', 'unit')} AS day",
        )
        .distinct()
    )
    join_condition = """calendar = calendar_name AND unit = coalesce(period, 'hours') AND day = bar_day
        AND (unit != 'hours' OR date_time >= market_open AND date_time < market_close)"""
    slotted_bars = add_columns(
        bars,
        bar_day=period_start(utc_date("date_time"), "period"),
        slot=_slot_number("date_time"),
    )
    # Prefer a broadcast: calendars do not grow with the store, and most bars fall on a few recent days, skewing a shuffle.
    schedule_and_count = materialize_with_metrics(
        trading_hours.unionByName(trading_periods, allowMissingColumns=True), "count(*)"
    )
    joined_bars = slotted_bars.join(
        broadcast_if_small(*schedule_and_count), expr(join_condition), "left"
    )
    return joined_bars.selectExpr(
        *_SERIES_CALENDAR_KEY,
        f"{_bucket('slot')} AS bucket",
        "date_time",
        f"{IS_ON_GRID} AS on_grid",
        f"IF(unit != 'hours', shiftleft(1L, int(pmod(slot, {_PERIOD_SLOTS}))), NULL) AS period_bit",
    )
