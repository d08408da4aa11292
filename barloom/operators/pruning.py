"""Derive pushdown filters for partition pruning and file skipping from a table of requests or changes.

Only bounded summaries are collected to the driver: a few time spans per interval and at most one row per bucket hash.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from barloom.functions.columns import (
    add_columns,
    aggregate,
    comma_join,
    literal,
    string_literals,
)
from barloom.functions.intervals import IS_KNOWN_INTERVAL, STEP_MICROS, bar_partition
from barloom.functions.times import DAY_MICROS, MIN_TIMESTAMP, MAX_TIMESTAMP
from barloom.schemas import BUCKET, PARTITION, TableSpec, bucket_hash
from barloom.session import BROADCAST_ROWS

# Maximum number of time spans per interval in a filter. Only the widest gaps between ranges are skipped.
MAX_SPANS = 4
# Maximum number of instruments in an IN list. Larger sets are pruned by bucket only.
MAX_NAMED = 200

_MONTH_MICROS = 31 * DAY_MICROS
# Ranges are grouped by start month, clamped to this many months from 1970 to bound the number of groups.
_MOST_MONTHS = 1200
# Columns that identify a bar's instrument.
_OWNERS = ("instrument_id", "ticker")

Span = tuple[int, int]


def coalesce_spans(spans: Sequence[Span]) -> list[Span]:
    """Merge ``spans`` into at most :data:`MAX_SPANS` covering spans that are more than a month apart."""
    starts, ends = zip(*sorted(spans))
    max_ends = list(accumulate(ends, max))
    gaps = [(starts[i] - max_ends[i - 1], i) for i in range(1, len(starts))]
    split_indices = sorted(
        i for width, i in nlargest(MAX_SPANS - 1, gaps) if width > _MONTH_MICROS
    )
    return [
        (starts[first], max_ends[end - 1])
        for first, end in pairwise([0, *split_indices, len(starts)])
    ]


@dataclass(frozen=True)
class KeyFilter:
    """A filter on a key ``column``: the keys' bucket ``hashes`` and, for small key sets, the exact ``values``."""

    column: str
    hashes: list[int]
    values: list[int | str] | None

    @staticmethod
    def measures(column: str) -> list[Column]:
        return [expr(f"min({column}) AS least"), expr(f"max({column}) AS most")]

    @classmethod
    def from_summary(cls, column: str, hash_stats: Sequence[Row]) -> KeyFilter:
        non_null = [row for row in hash_stats if row.least is not None]
        use_in_list = len(non_null) <= MAX_NAMED and all(
            row.least == row.most for row in non_null
        )
        return cls(
            column,
            [row.hash for row in non_null],
            sorted(row.least for row in non_null) if use_in_list else None,
        )

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> KeyFilter:
        hash_stats = (
            add_columns(rows, hash=bucket_hash(column))
            .groupBy("hash")
            .agg(*cls.measures(column))
        )
        return cls.from_summary(column, hash_stats.collect())

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prune by bucket and file statistics. All matching rows are kept, but non-matching rows may remain."""
        if not self.hashes:
            return rows.filter("false")
        if (
            BUCKET in rows.columns
            and (bucket_spec := rows.schema[BUCKET].metadata).get("by") == self.column
        ):
            buckets = sorted(
                {hash_value % bucket_spec["count"] for hash_value in self.hashes}
            )
            rows = rows.filter(f"{BUCKET} IN ({comma_join(map(str, buckets))})")
        if self.values:
            literals = (
                literal(value) if isinstance(value, str) else f"{value}L"
                for value in self.values
            )
            rows = rows.filter(f"{self.column} IN ({comma_join(literals)})")
        return rows


@dataclass(frozen=True)
class PruningFilter:
    """A summary of requested ranges: their ``series`` and a few time ``spans`` per interval, in microseconds.

    Ranges have a ``bar_interval``, and a null bound means unbounded. All unknown intervals share the spans of ``''``.
    ``owners`` is the instrument filter, if the series keys include an instrument column. ``longest`` is the length of
    the longest range in bars.
    """

    spans: list[tuple[str, Span]]
    series: DataFrame
    n_series: int
    owners: KeyFilter | None
    longest: int

    @classmethod
    def by(
        cls, ranges: DataFrame, keys: Sequence[str] = ("bar_interval",)
    ) -> PruningFilter:
        since = f"unix_micros(nvl(range_start, {MIN_TIMESTAMP}))"
        until = f"unix_micros(nvl(range_end, {MAX_TIMESTAMP}))"
        instrument_key = next((name for name in _OWNERS if name in keys), None)
        binned = add_columns(
            ranges,
            known=f"IF({IS_KNOWN_INTERVAL}, bar_interval, '')",
            pool=f"least(greatest({since} DIV {_MONTH_MICROS}, -{_MOST_MONTHS}), {_MOST_MONTHS})",
            hash=bucket_hash(instrument_key or "bar_interval"),
        )
        agg_exprs = (
            f"min({since}) AS since",
            f"max({until}) AS until",
            f"max(({until} - {since}) DIV {STEP_MICROS}) AS n_bars",
            f"count(DISTINCT {comma_join(keys)}) AS n_series",
        )
        grouped = binned.groupingSets(
            [["known", "pool"], ["hash"]], "known", "pool", "hash"
        )
        summary = grouped.agg(
            *map(expr, agg_exprs), *KeyFilter.measures(instrument_key or "hash")
        ).collect()
        interval_spans, hash_stats = defaultdict(list), []
        for row in summary:
            if row.known is None:
                hash_stats.append(row)
            else:
                interval_spans[row.known].append((row.since, row.until))
        return cls(
            [
                (interval, span)
                for interval in sorted(interval_spans)
                for span in coalesce_spans(interval_spans[interval])
            ],
            ranges.select(*keys).distinct(),
            sum(row.n_series for row in hash_stats),
            instrument_key and KeyFilter.from_summary(instrument_key, hash_stats),
            max((row.n_bars for row in hash_stats), default=0),
        )

    def in_spans(self, bars: DataFrame) -> DataFrame:
        """Filter bars by instrument, interval and time, and by partition if they are read from a stored table."""
        conditions = []
        for interval, bounds in self.spans:
            since, until = (f"timestamp_micros({micros})" for micros in bounds)
            predicates = [
                (
                    f"bar_interval = {literal(interval)}"
                    if interval
                    else f"NOT {IS_KNOWN_INTERVAL}"
                ),
                f"({since} = {MIN_TIMESTAMP} OR date_time >= {since}) AND ({until} = {MAX_TIMESTAMP} OR date_time <= {until})",
            ]
            if PARTITION in bars.columns:
                first, last = (
                    bar_partition(literal(interval), timestamp)
                    for timestamp in (since, until)
                )
                predicates.append(f"{PARTITION} >= {first} AND {PARTITION} <= {last}")
            conditions.append(" AND ".join(predicates))
        return (self.owners.narrow(bars) if self.owners else bars).filter(
            " OR ".join(conditions) or "false"
        )

    def of_series(self, bars: DataFrame) -> DataFrame:
        """Semi-join bars to the requested series before a shuffle, if the series are few enough to broadcast."""
        if self.n_series > BROADCAST_ROWS.of(bars.sparkSession):
            return bars
        return bars.join(broadcast(self.series), self.series.columns, "left_semi")


def _common_instrument_key(*tables: DataFrame) -> list[str]:
    return [name for name in _OWNERS if all(name in table.columns for table in tables)][
        :1
    ]


def prune_bars(bars: DataFrame, ranges: DataFrame) -> DataFrame:
    """Prune bars to the instruments and per-interval time spans covering ``ranges``. Non-matching bars may remain."""
    return PruningFilter.by(
        ranges, ["bar_interval", *_common_instrument_key(bars, ranges)]
    ).in_spans(bars)


def to_point_ranges(bars: DataFrame) -> DataFrame:
    """Convert each bar to a range that starts and ends at its timestamp."""
    return add_columns(bars, range_start="date_time", range_end="date_time")


def with_time_range(
    df: DataFrame, interval: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Add the same interval and time range to every row. Bounds are SQL expressions and default to unbounded."""
    return add_columns(
        df,
        bar_interval=literal(interval),
        range_start=start or MIN_TIMESTAMP,
        range_end=end or MAX_TIMESTAMP,
    )


def prune_to_matching_bars(bars: DataFrame, other_bars: DataFrame) -> DataFrame:
    """Apply :func:`prune_bars` using the instruments and timestamps of ``other_bars``."""
    return prune_bars(bars, to_point_ranges(other_bars))


def prune_partition_folders(
    ranges: DataFrame, folders: Sequence[str], spec: TableSpec, n_buckets: int
) -> list[str]:
    """Return the partition ``folders`` of a bar table whose bucket and period both match the same range.

    Ranges without the table's ``bucket_by`` column match all instruments, and ranges without a ``bar_interval``
    column match all intervals and times. A null instrument matches nothing. Ranges are aggregated to one row per
    bucket and first period before the join, which bounds its size.
    """
    folders_df = ranges.sparkSession.createDataFrame(
        pa.table({"folder": list(folders)})
    )
    partitions = add_columns(folders_df, levels="str_to_map(folder, '/', '=')")
    keys, last_partition, conditions = {}, "NULL", []
    if spec.bucket_by in ranges.columns:
        keys["_bucket"] = (
            f"nvl2({spec.bucket_by}, {spec.folders(n_buckets)[BUCKET]}, NULL)"
        )
        conditions.append(f"int(levels.{BUCKET}) = _bucket")
    if "bar_interval" in ranges.columns:
        keys["_first"] = bar_partition(instant=f"nvl(range_start, {MIN_TIMESTAMP})")
        last_partition = bar_partition(instant=f"nvl(range_end, {MAX_TIMESTAMP})")
        conditions.append(
            f"split_part(levels.{PARTITION}, '-', 1) = split_part(_first, '-', 1)"
        )
        conditions.append(
            f"levels.{PARTITION} >= _first AND levels.{PARTITION} <= _last"
        )
    partition_bounds = aggregate(
        add_columns(ranges, **keys), keys, _last=f"max({last_partition})"
    )
    matched = partitions.join(
        partition_bounds, expr(" AND ".join(conditions)), "left_semi"
    )
    return sorted(row.folder for row in matched.select("folder").collect())


def filter_to_matching_partitions(
    existing: DataFrame, spec: TableSpec, rows: DataFrame
) -> DataFrame:
    """Filter a table's ``existing`` rows to the partitions that ``rows`` belong to."""
    if PARTITION not in existing.columns:
        return existing
    partitions = [
        partition
        for (partition,) in rows.selectExpr(spec.partition).distinct().collect()
    ]
    return existing.filter(
        f"{PARTITION} IN ({string_literals(partitions)})" if partitions else "false"
    )
