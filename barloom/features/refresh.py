"""A persisted feature table that is refreshed incrementally as the price store changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.features.steps import series_from_prices
from barloom.functions.columns import aggregate
from barloom.functions.intervals import bar_partition
from barloom.market.feed import (
    adjust_if_requested,
    quarantine_rejects,
    get_latest_valid_bars,
)
from barloom.market.instruments import register_tickers, with_instrument_id, with_ticker
from barloom.market.store import compare_with_store
from barloom.operators.pruning import to_point_ranges, prune_bars
from barloom.operators.skew import broadcast_or_salted_join
from barloom.plans.feature_plan import FeaturePlan
from barloom.schemas import (
    BAR_KEY,
    BAR_VALUES,
    BUCKET,
    INSTRUMENTS,
    PARTITION,
    PRICE_DATA,
    SERIES_KEY,
    TableSpec,
)
from barloom.session import (
    checkpoint,
    materialize,
    materialize_with_metrics,
    run_concurrently,
)
from barloom.sources.warehouse import Table, Warehouse

_IS_CHANGED = "effect != 'unchanged'"
_IS_AFFECTED = "date_time >= changed_from"


@dataclass(frozen=True)
class PendingSync:
    """A staged change set for the price store.

    ``bars`` holds the deduplicated feed bars with their effect on the store. ``touched`` holds the changed series,
    each with ``changed_from``, the timestamp of its earliest changed bar.
    """

    bars: DataFrame
    touched: DataFrame
    n_touched: int

    @classmethod
    def prepare(cls, warehouse: Warehouse, feed: DataFrame) -> PendingSync:
        """Stage a feed: quarantine invalid rows and register new tickers without modifying the stored bars."""
        latest_bars, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(get_latest_valid_bars(feed)),
            lambda: quarantine_rejects(warehouse, feed),
        )
        instruments = register_tickers(warehouse, latest_bars)
        stored_bars = warehouse.table(PRICE_DATA).read_for(
            to_point_ranges(with_instrument_id(latest_bars, instruments))
        )
        compared_bars = materialize(
            compare_with_store(latest_bars, instruments, stored_bars)
        )
        changed_series = aggregate(
            compared_bars.filter(_IS_CHANGED), SERIES_KEY, changed_from="min(date_time)"
        )
        return cls(compared_bars, *materialize_with_metrics(changed_series, "count(*)"))

    @property
    def changed_bars(self) -> DataFrame:
        return self.bars.filter(_IS_CHANGED).selectExpr(*BAR_KEY, *BAR_VALUES)

    def of_touched_series(self, table: Table, start_expr: str = "NULL") -> DataFrame:
        """Read the rows of the changed series with their ``changed_from``, optionally from ``start_expr`` onward."""
        ranges = self.touched.selectExpr(
            *SERIES_KEY, f"timestamp({start_expr}) AS range_start", "NULL AS range_end"
        )
        pruned_df = prune_bars(table.read_for(ranges), ranges)
        return broadcast_or_salted_join(
            pruned_df, self.touched, self.n_touched, SERIES_KEY, ["date_time"]
        )

    def affected(self, table: Table) -> DataFrame:
        """Read the rows of each changed series, starting at its first changed bar."""
        return (
            self.of_touched_series(table, "changed_from")
            .filter(_IS_AFFECTED)
            .drop("changed_from")
        )

    def unaffected(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to an unchanged series or precede their series' first changed bar."""
        joined_df = broadcast_or_salted_join(
            df, self.touched, self.n_touched, SERIES_KEY, ["date_time"], "left"
        )
        return joined_df.filter(f"({_IS_AFFECTED}) IS NOT TRUE").drop("changed_from")


@dataclass(frozen=True)
class FeatureTable:
    """A warehouse table holding the features that ``plan`` computes from the stored bars."""

    warehouse: Warehouse
    name: str
    plan: FeaturePlan

    def rebuild(self) -> DataFrame:
        """Recompute the table from the full price store, overwrite it and return its rows."""
        features = self._features(prices := self.warehouse.read(PRICE_DATA))
        table = self._table(features)
        table.replace(features, n_rows=prices.count())
        return table.read().drop(PARTITION, BUCKET)

    def read(self) -> DataFrame:
        return (
            self._table(self._features(self.warehouse.read(PRICE_DATA).limit(0)))
            .read()
            .drop(PARTITION, BUCKET)
        )

    def sync(self, feed: DataFrame, adjusted: bool = False) -> DataFrame:
        """Upsert a feed into the store, refresh the features and return the rewritten rows, keyed by ticker."""
        return self.apply(
            PendingSync.prepare(self.warehouse, adjust_if_requested(feed, adjusted))
        )

    def apply(self, pending: PendingSync) -> DataFrame:
        """Refresh the features of each changed series from its first changed bar onward, then upsert the bars.

        Features are written before prices so that a retry after a failure between the two writes detects the same
        changes. Writing prices first would lose them.
        """
        if not all(step.is_causal for step in self.plan.steps):
            raise ValueError(
                "New bars can change this plan's older rows, so its table has to be rebuilt"
            )
        price_table = self.warehouse.table(PRICE_DATA)
        changed_bars = pending.changed_bars
        history = pending.of_touched_series(price_table)
        unchanged_bars = history.join(
            changed_bars, list(BAR_KEY), "left_anti"
        ).selectExpr(*changed_bars.columns)
        features = self.plan.apply(
            series_from_prices(checkpoint(unchanged_bars.union(changed_bars)))
        )
        refreshed_df = (
            features.attach(pending.touched).keep(_IS_AFFECTED).feature_rows()
        )
        table = self._table(refreshed_df)
        if not table.is_written():
            self.rebuild()
        affected_keys = (
            pending.affected(table)
            .select(*BAR_KEY)
            .union(changed_bars.select(*BAR_KEY))
        )
        table.rewrite(
            affected_keys,
            lambda existing_df: pending.unaffected(existing_df).unionByName(
                refreshed_df
            ),
        )
        price_table.upsert(pending.bars)
        rewritten_df = with_ticker(
            pending.affected(table), self.warehouse.read(INSTRUMENTS)
        )
        return rewritten_df.selectExpr(
            "ticker", *refreshed_df.drop("instrument_id").columns
        )

    def _features(self, prices: DataFrame) -> DataFrame:
        return self.plan.apply(series_from_prices(prices)).feature_rows()

    def _table(self, features: DataFrame) -> Table:
        ddl = features.schema.toNullable().toDDL()
        return self.warehouse.table(
            TableSpec(self.name, ddl, BAR_KEY, bar_partition(), "instrument_id")
        )
