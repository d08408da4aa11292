"""Market-wide features shared by all series."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from barloom.features.steps import Step
from barloom.functions.columns import add_columns, aggregate
from barloom.functions.times import utc_date
from barloom.operators.series import SeriesFrame
from barloom.operators.skew import broadcast_or_salted_join
from barloom.session import materialize_with_metrics

_UTC_DATE = utc_date("date_time")


def with_breadth(series: SeriesFrame, market_bars: DataFrame) -> SeriesFrame:
    """Add ``breadth``: the fraction of ``market_bars`` on the same UTC date that closed above their open."""
    by_day = aggregate(
        add_columns(market_bars, _day=_UTC_DATE),
        ["_day"],
        breadth="count_if(close > open) / count(*)",
    )
    daily_breadth, n_days = materialize_with_metrics(by_day, "count(*)")
    joined = broadcast_or_salted_join(
        add_columns(series.result(), _day=_UTC_DATE),
        daily_breadth,
        n_days,
        ["_day"],
        series.keys,
        "left",
    )
    return replace(series, rows=joined.drop("_day"), layout=None)


@dataclass(frozen=True)
class MarketContext(Step):
    """Add the UTC ``weekday`` (Monday is 1) and ``breadth`` as features. Requires :func:`with_breadth` upstream."""

    needs = ("breadth",)

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        return series.add_features(
            weekday=f"weekday({_UTC_DATE}) + 1", breadth="breadth"
        )
