"""Window functions over time series of any length.

``PARTITION BY series ORDER BY time`` sends a whole series to one task. A :class:`SeriesFrame` first counts the
rows per series. If there is no skew, it uses that plain window. Otherwise it splits the long series into segments
of equal row count that overlap by the calculation's lookback and lookahead::

    rows       1 ........ S | S+1 ...... 2S | 2S+1 ... n
    segment 0  [============]--
    segment 1           ----[===============]--
    segment 2                           ----[==========]      = owned rows   - overlap

Windows then run per segment, after one shuffle, and each row is emitted by the segment that owns it.
Unbounded calculations (running totals, forward and backward fills) merge in a carry from one summary row per
segment. In both cases the results match those of a single window over the whole series.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate, comma_join
from barloom.functions.times import DAY_MICROS
from barloom.operators.skew import GroupSizes, broadcast_if_small
from barloom.session import checkpoint, checkpoint_partitioned, materialize_with_metrics

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Sentinel segment number for series that are short enough not to be split.
_UNSEGMENTED = -1


@dataclass(frozen=True)
class _WholeSeriesLayout:
    """Layout in which each series is one window partition of at most ``longest`` rows."""

    longest: int

    def offers(self, back: int, ahead: int) -> bool:
        return True


@dataclass(frozen=True)
class _SegmentedLayout:
    """Layout that splits long series every ``groups.limit`` rows. ``back`` and ``ahead`` are the remaining overlap.

    ``thinned`` is set once rows are filtered out: the segments are still a good partitioning, but invalid for windows.
    """

    groups: GroupSizes
    back: int
    ahead: int
    longest: int
    thinned: bool = False

    def offers(self, back: int, ahead: int) -> bool:
        return not self.thinned and self.back >= back and self.ahead >= ahead

    def holds(self, back: int, ahead: int) -> str:
        """Return a SQL predicate for a segment's owned rows, widened (or narrowed) by ``back`` and ``ahead`` rows."""
        size = self.groups.limit
        return f"_segment = {_UNSEGMENTED} OR _position - _segment * {size} BETWEEN {1 - back} AND {size + ahead}"


@dataclass(frozen=True)
class SeriesFrame:
    """A DataFrame of time series, each identified by ``keys`` and ordered by a unique, non-null ``date_time``.

    Call :meth:`looking` before using a window, to declare its lookback and lookahead. ``features`` lists the model
    input columns; all other columns pass through. Columns whose names start with ``_`` are temporary.
    ``is_costly`` marks data that should be checkpointed rather than recomputed.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    features: tuple[str, ...] = ()
    never_null: frozenset[str] = frozenset()
    is_costly: bool = False
    layout: _WholeSeriesLayout | _SegmentedLayout | None = None

    # Layout

    def reserve(self, back: int = 0, ahead: int = 0) -> SeriesFrame:
        """Partition the series with the given overlap. Reserving for several steps at once saves a shuffle per step."""
        if self.layout and self.layout.offers(back, ahead):
            return self
        df = self.result()
        if self.layout or self.is_costly:
            df = checkpoint(df)
        groups = GroupSizes.measure(df, self.keys)
        groups = replace(groups, limit=max(groups.limit, 4 * (back + ahead)))
        if not groups.is_skewed:
            return replace(
                self,
                rows=groups.repartition(df, *self.keys),
                layout=_WholeSeriesLayout(groups.largest),
            )
        layout = _SegmentedLayout(
            groups, back, ahead, longest=back + groups.limit + ahead
        )
        return replace(
            self, rows=_split_into_segments(df, groups, back, ahead), layout=layout
        )

    def looking(self, back: int = 0, ahead: int = 0) -> SeriesFrame:
        """Prepare for windows with the given total lookback and lookahead, consuming that much overlap."""
        series = self.reserve(back, ahead)
        series, layout = (
            replace(series, is_costly=series.is_costly or back > 0),
            series.layout,
        )
        if isinstance(layout, _WholeSeriesLayout):
            return series
        valid_df = series.rows.filter(layout.holds(layout.back, layout.ahead))
        return replace(
            series,
            rows=valid_df,
            layout=replace(layout, back=layout.back - back, ahead=layout.ahead - ahead),
        )

    def checkpointed(self) -> SeriesFrame:
        """Checkpoint the frame for reuse, dropping all temporary columns except those the layout needs."""
        temp_cols = {name for name in self.rows.columns if name.startswith("_")} - {
            "_segment",
            "_position",
            "_length",
        }
        checkpoint_fn = checkpoint_partitioned if self.layout else checkpoint
        return replace(
            self, rows=checkpoint_fn(self.rows.drop(*temp_cols)), is_costly=False
        )

    def for_reuse(self) -> SeriesFrame:
        """Checkpoint the frame only if it is expensive to recompute."""
        return self.checkpointed() if self.is_costly else self

    def result(self) -> DataFrame:
        """Return the DataFrame without overlap rows or temporary columns."""
        df = self._own_rows()
        return df.drop(*(name for name in df.columns if name.startswith("_")))

    def feature_rows(self, features: Iterable[str] | None = None) -> DataFrame:
        """Select the keys, the timestamp and the given features (all features by default)."""
        return self._own_rows().selectExpr(
            *self.keys, "date_time", *(features or self.features)
        )

    def _own_rows(self) -> DataFrame:
        return (
            self.rows.filter(self.layout.holds(0, 0))
            if self._is_cut and not self.layout.thinned
            else self.rows
        )

    @property
    def _is_cut(self) -> bool:
        return isinstance(self.layout, _SegmentedLayout)

    @property
    def _partition(self) -> tuple[str, ...]:
        if self.layout is None:
            raise RuntimeError("Call looking() before using a window")
        return (*self.keys, "_segment") if self._is_cut else self.keys

    # Window clauses

    def over(self, frame: str = "", within: Sequence[str] = ()) -> str:
        """Return a time-ordered ``OVER`` clause per series, optionally partitioned further by ``within``."""
        return f"OVER (PARTITION BY {comma_join((*self._partition, *within))} ORDER BY date_time {frame})"

    def trailing(self, length: int) -> str:
        """Return the ``OVER`` clause for the last ``length`` rows, including the current row."""
        return self.over(f"ROWS {length - 1} PRECEDING")

    def rolling(self, function: str, column: str, length: int) -> str:
        """Return SQL for a rolling aggregate that is null unless the window has ``length`` non-null values."""
        is_non_null = column in self.never_null
        n_values = (
            f"row_number() {self.over()}"
            if is_non_null
            else f"count({column}) {self.trailing(length)}"
        )
        return f"IF({n_values} >= {length}, {function}({column}) {self.trailing(length)}, NULL)"

    def rolling_mean(self, column: str, length: int) -> str:
        """Return SQL for the mean of the last ``length`` values. A sliding sum costs a third of a sliding ``avg``."""
        return f"{self.rolling('sum', column, length)} / {length}"

    # Columns and rows

    def add(self, /, **expressions: str) -> SeriesFrame:
        """Add or replace columns."""
        return replace(self, rows=add_columns(self.rows, **expressions))

    def add_features(self, /, **expressions: str) -> SeriesFrame:
        """Add or replace columns and register them as features."""
        return self.add(**expressions).with_features((*self.features, *expressions))

    def drop(self, *names: str) -> SeriesFrame:
        return replace(self, rows=self.rows.drop(*names))

    def with_features(self, names: Iterable[str]) -> SeriesFrame:
        return replace(self, features=tuple(dict.fromkeys(names)))

    def known_filled(self, names: Iterable[str]) -> SeriesFrame:
        """Mark columns as non-null, so later steps can skip counting and filling nulls."""
        return replace(self, never_null=self.never_null.union(names))

    def keep(self, condition: str) -> SeriesFrame:
        """Filter rows by ``condition``. Later windows count only the remaining rows, so they rebuild the segments."""
        filtered = replace(self, rows=self._own_rows().filter(condition))
        return (
            replace(filtered, layout=replace(self.layout, thinned=True))
            if self._is_cut
            else filtered
        )

    def keep_series(self, condition: str) -> SeriesFrame:
        """Filter whole series, preserving the layout. ``condition`` must be constant within each series."""
        return replace(self, rows=self.rows.filter(condition))

    def keep_complete(self, columns: Iterable[str]) -> SeriesFrame:
        """Drop the rows in which any of ``columns`` is null."""
        return self.keep(
            " AND ".join(f"{name} IS NOT NULL" for name in columns) or "true"
        )

    def numbered(self) -> SeriesFrame:
        """Add ``_position``, the 1-based row number within the series, and ``_remaining``, the number of later rows."""
        if self._is_cut and self.layout.thinned:
            return self.for_reuse()._renumbered()
        series = self.looking()
        length = f"count(*) {series.over(UNBOUNDED_FRAME)}"
        if series._is_cut:
            return series.add(_remaining=f"coalesce(_length, {length}) - _position")
        position = f"row_number() {series.over()}"
        return series.add(
            _position=f"bigint({position})", _remaining=f"{length} - {position}"
        )

    def _renumbered(self) -> SeriesFrame:
        """Like :meth:`numbered`, using per-segment row counts to avoid rebuilding filtered segments."""
        counts_df = aggregate(
            self.rows.filter(f"_segment != {_UNSEGMENTED}"),
            self._partition,
            _count="count(*)",
        )
        sum_over = f"sum(_count) OVER (PARTITION BY {comma_join(self.keys)} ORDER BY _segment ROWS BETWEEN"
        offsets_df = counts_df.selectExpr(
            *self._partition,
            f"{sum_over} UNBOUNDED PRECEDING AND 1 PRECEDING) AS _before",
            f"{sum_over} 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS _after",
        )
        numbered = self._with_summary(offsets_df, self._partition).add(
            _position=f"coalesce(_before, 0) + row_number() {self.over()}",
            _remaining=f"coalesce(_after, 0) + count(*) {self.over(UNBOUNDED_FRAME)} - row_number() {self.over()}",
        )
        return numbered.drop("_before", "_after")

    def newest(self) -> DataFrame:
        """Return the latest row of each series."""
        return self.numbered().keep("_remaining = 0").result()

    # Calculations over the whole series

    def running_sum(self, /, **expressions: str) -> SeriesFrame:
        """Add the cumulative sum of each expression within its series, ignoring nulls."""
        return self._scan(
            "sum({})",
            "coalesce({local} + {carry}, {local}, {carry})",
            expressions,
            backward=False,
        )

    def fill_forward(self, /, **expressions: str) -> SeriesFrame:
        """Add each expression with nulls forward-filled from the previous non-null value, at any distance."""
        return self._scan(
            "last({}, true)", "coalesce({local}, {carry})", expressions, backward=False
        )

    def fill_backward(self, /, **expressions: str) -> SeriesFrame:
        """Add each expression with nulls backfilled from the next non-null value, at any distance."""
        return self._scan(
            "last({}, true)", "coalesce({local}, {carry})", expressions, backward=True
        )

    def _scan(
        self, agg_sql: str, merge_sql: str, expressions: dict[str, str], backward: bool
    ) -> SeriesFrame:
        """Compute a running aggregate per segment, then merge in the aggregate of all rows preceding the segment."""
        if not expressions:
            return self
        series = self.looking()
        partition_cols = series._partition
        direction = "DESC" if backward else "ASC"
        row_window = f"OVER (PARTITION BY {comma_join(partition_cols)} ORDER BY date_time {direction} ROWS UNBOUNDED PRECEDING)"
        series = series.add(
            **{
                name: f"{agg_sql.format(expr)} {row_window}"
                for name, expr in expressions.items()
            }
        )
        if not series._is_cut:
            return series

        # Take each segment's carry from its last row that does not overlap the next segment.
        size = series.layout.groups.limit
        carry_position = (
            series.layout.ahead + 1 if backward else size - series.layout.back
        )
        carry_window = f"OVER (PARTITION BY {comma_join(self.keys)} ORDER BY _segment {direction} ROWS UNBOUNDED PRECEDING)"
        carry_df = series.rows.filter(
            f"_segment != {_UNSEGMENTED} AND _position - _segment * {size} = {carry_position}"
        ).selectExpr(
            *self.keys,
            f"_segment + {-1 if backward else 1} AS _segment",
            *(
                f"{agg_sql.format(name)} {carry_window} AS _carry_{name}"
                for name in expressions
            ),
        )
        # Materialize the small carry table so the upstream lineage does not appear twice in every downstream plan.
        carry_df = broadcast_if_small(*materialize_with_metrics(carry_df, "count(*)"))
        merged_exprs = {
            name: merge_sql.format(local=name, carry=f"_carry_{name}")
            for name in expressions
        }
        df = add_columns(
            series.rows.join(carry_df, list(partition_cols), "left"), **merged_exprs
        )
        return replace(
            series, rows=df.drop(*(f"_carry_{name}" for name in expressions))
        )

    def totals(self, /, **aggregates: str) -> DataFrame:
        """Return one row per series with the named aggregates."""
        return aggregate(self._own_rows(), self.keys, **aggregates)

    def add_totals(self, /, **aggregates: str) -> SeriesFrame:
        """Add whole-series aggregates to every row of each series."""
        series = self if self.layout else self.reserve()
        full_window = series.over(UNBOUNDED_FRAME)
        with_totals = series.add(
            **{name: f"{expr} {full_window}" for name, expr in aggregates.items()}
        )
        if not series._is_cut:
            return with_totals

        # The window covers all of an unsegmented series, so only segmented series need a separate aggregation.
        total_aggs = {f"_total_{name}": expr for name, expr in aggregates.items()}
        joined = with_totals._with_summary(
            series.keep_series(f"_segment != {_UNSEGMENTED}").totals(**total_aggs),
            self.keys,
        )
        merged_exprs = {
            name: f"IF(_segment = {_UNSEGMENTED}, {name}, _total_{name})"
            for name in aggregates
        }
        return joined.add(**merged_exprs).drop(*total_aggs)

    def _with_summary(self, summary_df: DataFrame, on: Sequence[str]) -> SeriesFrame:
        """Left-join a table with one row per segmented series or segment. Its columns are null on all other rows."""
        summary_df = broadcast_if_small(
            *materialize_with_metrics(summary_df, "count(*)")
        )
        return replace(self, rows=self.rows.join(summary_df, list(on), "left"))

    def attach(self, lookup_df: DataFrame) -> SeriesFrame:
        """Join a table with few rows per series without reshuffling the segments. Unmatched series are dropped."""
        if not self._is_cut:
            return replace(self, rows=self.rows.join(lookup_df, list(self.keys)))
        groups = self.layout.groups
        segment_expr = f"explode(coalesce(sequence(0, (_size - 1) DIV {groups.limit}), array({_UNSEGMENTED}L)))"
        replicated_df = add_columns(
            lookup_df.join(groups.large, list(groups.keys), "left"),
            _segment=segment_expr,
        )
        return replace(
            self,
            rows=self.rows.join(replicated_df.drop("_size"), list(self._partition)),
        )

    def branch(self, lookup_df: DataFrame, key: str) -> SeriesFrame:
        """Like :meth:`attach`, but add ``key`` to the series keys so that each lookup row gets its own series."""
        return replace(self.attach(lookup_df), keys=(*self.keys, key))


def _split_into_segments(
    df: DataFrame, groups: GroupSizes, back: int, ahead: int
) -> DataFrame:
    """Shuffle rows into overlapping segments and add each row's ``_position`` in its series.

    Positions are derived from row counts per time bucket. Their running total gives the segments that each bucket
    overlaps and the offset of each segment's first row, which avoids sorting a whole series.
    """
    keys, size = list(groups.keys), groups.limit
    bucket_expr, counts_df, n_buckets = _count_per_bucket(
        df.join(groups.large, keys, "left_semi"), keys, size
    )
    window_prefix = f"PARTITION BY {comma_join(keys)} ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING AND"
    buckets_df = add_columns(
        counts_df,
        _offset=f"sum(_count) OVER ({window_prefix} CURRENT ROW) - _count",
        _length=f"sum(_count) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
    )
    first_segment = f"greatest(_offset - {ahead}, 0) DIV {size}"
    last_segment = f"(least(_offset + _count + {back}, _length) - 1) DIV {size}"
    joined_df = add_columns(df, _bucket=bucket_expr).join(
        broadcast_if_small(buckets_df, n_buckets), [*keys, "_bucket"], "left"
    )
    exploded_df = add_columns(
        joined_df,
        _segment=f"explode(IF(_count IS NULL, array({_UNSEGMENTED}L), sequence({first_segment}, {last_segment})))",
    )
    segment_window = f"OVER (PARTITION BY {comma_join(keys)}, _segment ORDER BY date_time ROWS UNBOUNDED PRECEDING)"
    return add_columns(
        groups.repartition(exploded_df, *keys, "_segment"),
        _position=f"coalesce(first(_offset) {segment_window}, 0) + row_number() {segment_window}",
    ).drop("_bucket", "_count", "_offset")


def _count_per_bucket(
    df: DataFrame, keys: list[str], max_rows: int
) -> tuple[str, DataFrame, int]:
    """Count rows per series and day, or per finer time bucket if any day has more than ``max_rows`` rows."""
    width = DAY_MICROS
    while True:
        bucket_expr = f"unix_micros(date_time) DIV {width}"
        counts_df = aggregate(
            add_columns(df, _bucket=bucket_expr), [*keys, "_bucket"], _count="count(*)"
        )
        counts_df, n_buckets, max_count = materialize_with_metrics(
            counts_df, "count(*)", "max(_count)"
        )
        if max_count <= max_rows or width == 1:
            return bucket_expr, counts_df, n_buckets
        width = max(width * max_rows // (16 * max_count), 1)
