"""Resample bars to coarser intervals so that those intervals do not have to be downloaded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from barloom.functions.columns import (
    add_columns,
    aggregate,
    comma_join,
    literal,
    string_literals,
)
from barloom.functions.intervals import (
    DAILY,
    INTRADAY_MINUTES,
    PERIOD,
    STEP_SECONDS,
    period_start,
)
from barloom.functions.times import utc_midnight, utc_date

# Maps each source interval to the coarser intervals it is rolled up into.
ROLLUPS = {
    **dict.fromkeys(INTRADAY_MINUTES, (DAILY,)),
    "1m": ("5m", "15m", "30m", DAILY),
    DAILY: ("1wk", "1mo", "3mo"),
}


def resample(
    prices: DataFrame, rollups: Mapping[str, Sequence[str]] = ROLLUPS
) -> DataFrame:
    """Aggregate the values as stored into one bar per series, target interval and non-empty UTC time bucket.

    Volume is null if all source volumes are null or if the sum overflows. This takes a single shuffle with partial
    aggregation, so a long series does not become a hot key.
    """
    map_entries = comma_join(
        f"{literal(source)}, array({string_literals(targets)})"
        for source, targets in rollups.items()
    )
    source_bars = prices.filter(f"bar_interval IN ({string_literals(rollups)})")
    renamed = source_bars.withColumnsRenamed(
        {"bar_interval": "source_interval", "date_time": "bar_time"}
    )
    exploded = add_columns(
        renamed, bar_interval=f"explode(map({map_entries})[source_interval])"
    )
    bucketed = add_columns(
        add_columns(exploded, step=STEP_SECONDS, period=PERIOD),
        date_time=f"""IF(period IS NULL, timestamp_seconds(unix_seconds(bar_time) - pmod(unix_seconds(bar_time), step)),
            {utc_midnight(period_start(utc_date("bar_time"), "period"))})""",
    )
    return aggregate(
        bucketed,
        ["instrument_id", "source_interval", "bar_interval", "date_time"],
        open="min_by(open, bar_time)",
        high="max(high)",
        low="min(low)",
        close="max_by(close, bar_time)",
        volume="try_cast(sum(CAST(volume AS DECIMAL(28))) AS BIGINT)",
        n_bars="count(*)",
    )
