"""Range joins between bars and time ranges of the same series.

Joining on the series key alone compares every range with every bar, which is quadratic for a hot key.
Instead, both sides are split into time buckets of a fixed number of bars, so a range is only compared with bars in
the buckets it overlaps. ``range_start`` and ``range_end`` are both inclusive, and null means unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barloom.functions.columns import add_columns, aggregate, comma_join
from barloom.functions.intervals import STEP_SECONDS
from barloom.functions.times import MIN_TIMESTAMP, MAX_TIMESTAMP, add_micros
from barloom.operators.pruning import PruningFilter
from barloom.operators.series import SeriesFrame
from barloom.operators.skew import GroupSizes, salted_join, broadcast_or_salted_join
from barloom.session import materialize

BUCKET_BARS = 512
# Buckets with more ranges than this are replicated, which caps a task's output at this multiple of its bars.
RANGES_PER_BUCKET = 512
# Overlapping ranges within a time bucket are salted into this many groups, each merged independently.
MERGE_SALT_BUCKETS = 16
# If every range spans fewer buckets than this, skip clamping the ranges to the time bounds of their series.
SHORT_RANGE_BUCKETS = 64

_BUCKET_SECONDS = f"({STEP_SECONDS} * {BUCKET_BARS})"
_IN_RANGE_CONDITION = "date_time BETWEEN range_start AND range_end"


def _bucket(timestamp: str) -> str:
    return f"floor(unix_seconds({timestamp}) / {_BUCKET_SECONDS})"


def _add_time_bucket(bars: DataFrame) -> DataFrame:
    return add_columns(bars, _bucket=_bucket("date_time"))


def _explode_range_buckets(ranges: DataFrame) -> DataFrame:
    buckets = f"explode(sequence({_bucket('range_start')}, {_bucket('range_end')}))"
    return add_columns(ranges.filter("range_start <= range_end"), _bucket=buckets)


def _prune_and_clamp(
    ranges: DataFrame, bars: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prune the bars to the requested ranges, and clamp each range to the time bounds of its series.

    Clamping handles null and extreme bounds. It needs a scan of the bar keys, so it is skipped if all ranges are short.
    """
    pruning_filter = PruningFilter.by(ranges, keys)
    bars = pruning_filter.of_series(pruning_filter.in_spans(bars))
    if pruning_filter.longest < SHORT_RANGE_BUCKETS * BUCKET_BARS:
        bounded = {
            "range_start": f"nvl(range_start, {MIN_TIMESTAMP})",
            "range_end": f"nvl(range_end, {MAX_TIMESTAMP})",
        }
        return add_columns(ranges, **bounded), bars
    series_bounds = aggregate(
        bars, keys, _first="min(date_time)", _last="max(date_time)"
    )
    joined = broadcast_or_salted_join(
        ranges, series_bounds, pruning_filter.n_series, keys, ranges.columns
    )
    bounded = add_columns(
        joined,
        range_start="greatest(range_start, _first)",
        range_end="least(range_end, _last)",
    )
    return bounded.drop("_first", "_last"), bars


def join_ranges(
    ranges: DataFrame, bars: DataFrame, keys: Sequence[str], range_id: str
) -> DataFrame:
    """Join each range to the bars it contains. Handles ranges of any length and skewed keys."""
    ranges, bars = _prune_and_clamp(ranges, bars, keys)
    exploded = materialize(_explode_range_buckets(ranges))
    bucket_sizes = GroupSizes.measure(exploded, [*keys, "_bucket"], RANGES_PER_BUCKET)
    # A broadcast join would concentrate all the output for a hot series in the few tasks that scan it.
    return (
        bucket_sizes.join(
            exploded, _add_time_bucket(bars), [range_id], strategy="merge"
        )
        .filter(_IN_RANGE_CONDITION)
        .drop("_bucket")
    )


def join_short_ranges(
    ranges: DataFrame, bars: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`join_ranges`, but requires non-null bounds and a bounded number of ranges per bar."""
    pruning_filter = PruningFilter.by(ranges, keys)
    pruned_bars = _add_time_bucket(
        pruning_filter.of_series(pruning_filter.in_spans(bars))
    )
    return (
        _explode_range_buckets(ranges)
        .join(pruned_bars, [*keys, "_bucket"])
        .filter(_IN_RANGE_CONDITION)
        .drop("_bucket")
    )


def semi_join_ranges(
    bars: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each bar that falls within at least one range, exactly once."""
    join_keys = [*keys, "_bucket"]
    ranges, bars = _prune_and_clamp(ranges, bars, keys)
    bucket_start = f"timestamp_seconds(_bucket * {_BUCKET_SECONDS})"
    bucket_end = add_micros(f"timestamp_seconds((_bucket + 1) * {_BUCKET_SECONDS})", -1)
    exploded = _explode_range_buckets(ranges).selectExpr(
        *join_keys,
        f"greatest(range_start, {bucket_start}) AS range_start",
        f"least(range_end, {bucket_end}) AS range_end",
        f"pmod(xxhash64(range_start, range_end), {MERGE_SALT_BUCKETS}) AS _lot",
    )
    merged = materialize(_merge_overlaps(exploded, [*join_keys, "_lot"]))
    condition = " AND ".join(
        [
            *(f"bar.{column} = piece.{column}" for column in join_keys),
            _IN_RANGE_CONDITION,
        ]
    )
    return (
        _add_time_bucket(bars)
        .alias("bar")
        .join(merged.alias("piece"), expr(condition), "left_semi")
        .drop("_bucket")
    )


def count_overlaps(
    bars: DataFrame, ranges: DataFrame, keys: Sequence[str], range_id: str
) -> tuple[DataFrame, DataFrame]:
    """Return each covered bar once with its ``n_ranges``, and each range ID with its ``n_bars``.

    Range bounds must be non-null. A sweep line avoids joining ranges to bars: both counts come from running totals
    over each series' bars and range endpoints.
    """
    endpoints_expr = f"stack(2, range_start, 1, {add_micros('range_end', 1)}, -1) AS (date_time, opened)"
    endpoints = ranges.filter("range_start <= range_end").selectExpr(
        range_id, *keys, endpoints_expr
    )
    event_keys = [*keys, "date_time"]
    bar_events = bars.selectExpr(
        *event_keys, f"struct({comma_join(bars.drop(*event_keys).columns)}) AS bar"
    )
    combined = bar_events.unionByName(
        endpoints.drop(range_id), allowMissingColumns=True
    )
    events = aggregate(
        combined,
        event_keys,
        bar="first(bar, true)",
        is_bar="count(bar)",
        opened="coalesce(sum(opened), 0)",
    )
    series = SeriesFrame(events, tuple(keys), is_costly=True)
    running_totals = materialize(
        series.running_sum(n_ranges="opened", n_seen="is_bar").result()
    )

    endpoint_totals = salted_join(
        endpoints,
        running_totals.selectExpr(*event_keys, "n_seen - is_bar AS n_before"),
        event_keys,
        [range_id],
    )
    counts = ranges.join(
        aggregate(endpoint_totals, [range_id], n="-sum(opened * n_before)"),
        range_id,
        "left",
    )
    covered_bars = running_totals.filter("is_bar > 0 AND n_ranges > 0").select(
        *event_keys, "bar.*", "n_ranges"
    )
    return covered_bars, counts.selectExpr(range_id, "coalesce(n, 0) AS n_bars")


def _merge_overlaps(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping ranges per key to reduce the number of comparisons per bar."""
    window_spec = f"PARTITION BY {comma_join(keys)} ORDER BY range_start"
    prev_max_end = f"max(range_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = add_columns(ranges, _opens=f"IF(range_start <= {prev_max_end}, 0, 1)")
    runs = add_columns(flagged, _run=f"sum(_opens) OVER ({window_spec})")
    return aggregate(
        runs,
        [*keys, "_run"],
        range_start="min(range_start)",
        range_end="max(range_end)",
    )
