"""Point-in-time data cleaning: null imputation and outlier clipping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.features.steps import Step, validate_choices, validate_counts, run_steps
from barloom.functions.numbers import TOLERANCE, double, sorted_quantile
from barloom.operators.series import SeriesFrame
from barloom.schemas import BAR_VALUES, PRICES

FILL_METHODS = ("ffill", "bfill", "mean")


@dataclass(frozen=True)
class CleanBars(Step):
    """Forward-fill null prices, replace null volume with 0, and clip each column to rolling IQR bounds.

    The bounds lie ``outlier_k`` interquartile ranges outside the quartiles of the column's last ``window``
    unclipped values. Columns are clipped independently, so a close may fall outside the low-high range. Rows whose
    prices are all still null after filling are dropped. Price columns missing from the input are skipped.

    ``tz`` is the time zone in which a plan interprets naive timestamps. ``calendar`` only records which exchange
    the series follow: cleaning adds no rows for missing sessions.
    """

    outlier_k: float = 1.5
    window: int = 30
    price_cols: Sequence[str] = PRICES
    tz: str = "UTC"
    calendar: str | None = None

    def __post_init__(self) -> None:
        validate_counts([self.window], "The cleaning window")
        if self.outlier_k < 0:
            raise ValueError("outlier_k must not be negative")

    @property
    def back(self) -> int:
        return self.window - 1

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        price_cols = [name for name in self.price_cols if name in series.features]
        volume_cols = [name for name in ["volume"] if name in series.features]
        nullable_cols = [name for name in price_cols if name not in series.never_null]
        if nullable_cols:
            series = series.fill_forward(**{name: name for name in nullable_cols})
            series = series.add(
                _has_price=f"coalesce({', '.join(price_cols)}) IS NOT NULL"
            )
        series = series.looking(self.back).add(
            **{name: f"coalesce(double({name}), 0D)" for name in volume_cols}
        )
        series = self._clip(series, [*price_cols, *volume_cols]).known_filled(
            volume_cols
        )
        return series.keep("_has_price") if nullable_cols else series

    def _clip(self, series: SeriesFrame, columns: list[str]) -> SeriesFrame:
        window_exprs = {}
        quartile_exprs = {}
        clip_exprs = {}
        for name in columns:
            window_exprs[f"_recent_{name}"] = (
                f"sort_array(collect_list({name}) {series.trailing(self.window)})"
            )
            quartile_exprs[f"_q1_{name}"] = sorted_quantile(f"_recent_{name}", 0.25)
            quartile_exprs[f"_q3_{name}"] = sorted_quantile(f"_recent_{name}", 0.75)
            margin = f"{double(self.outlier_k)} * (_q3_{name} - _q1_{name})"
            clipped = (
                f"least(greatest({name}, _q1_{name} - {margin}), _q3_{name} + {margin})"
            )
            clip_exprs[name] = f"IF({name} IS NULL, NULL, {clipped})"
        return (
            series.add(**window_exprs)
            .add(**quartile_exprs)
            .add(**clip_exprs)
            .drop(*window_exprs, *quartile_exprs)
        )


def impute(series: SeriesFrame, method: str, /, **columns: str) -> SeriesFrame:
    """Add each column with its nulls imputed by forward fill, backward fill or the series mean.

    Backward fill and mean imputation use later rows, so they leak future data into a forecast's features.
    """
    validate_choices([method], FILL_METHODS, "fill method")
    if method == "ffill":
        return series.fill_forward(**columns)
    if method == "bfill":
        return series.fill_backward(**columns)
    with_means = series.add_totals(
        **{f"_mean_{name}": f"avg({source})" for name, source in columns.items()}
    )
    return with_means.add(
        **{
            name: f"coalesce({source}, _mean_{name})"
            for name, source in columns.items()
        }
    )


def build_cleaning_report(series: SeriesFrame, step: CleanBars) -> DataFrame:
    """Count, per series, the bars changed by cleaning and those with an open or close outside the low-high range."""

    def count_inconsistent(prefix: str) -> str:
        open_close = f"{prefix}open, {prefix}close"
        return f"count_if(greatest({prefix}low - least({open_close}), greatest({open_close}) - {prefix}high) >= {TOLERANCE})"

    cleaned = run_steps(
        series.add(**{f"stored_{name}": name for name in BAR_VALUES}), step
    )
    price_changed = " OR ".join(
        f"abs({price} - stored_{price}) >= {TOLERANCE}" for price in PRICES
    )
    return cleaned.totals(
        n_bars="count(*)",
        n_null_volume="count_if(stored_volume IS NULL)",
        n_price_clipped=f"count_if({price_changed})",
        n_volume_clipped=f"count_if(abs(volume - coalesce(stored_volume, 0)) >= {TOLERANCE})",
        n_inconsistent_before=count_inconsistent("stored_"),
        n_inconsistent_after=count_inconsistent(""),
    )
