"""Rolling statistics, lags and market regimes. Window sizes are measured in rows, not days."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from barloom.features.steps import Step, validate_choices, validate_counts
from barloom.functions.numbers import snap_stddev_to_zero, double, safe_divide
from barloom.operators.moments import add_rolling_moments
from barloom.operators.series import SeriesFrame

# Maps each statistic to its column name suffix, in output column order.
STATISTICS = {
    "mean": "mean",
    "std": "std",
    "vol": "vol",
    "zscore": "z",
    "min": "min",
    "max": "max",
    "skew": "skew",
    "kurt": "kurt",
}
LAG_KINDS = {"raw": "lag", "diff": "diff", "pct": "ret"}
REGIME_FLAGS = {"is_bull": 1, "is_bear": -1, "is_side": 0}

# A relative gap within this tolerance of the band counts as on the boundary. Rounding error from averaging is smaller.
_BAND_TOLERANCE = 1e-14


@dataclass(frozen=True)
class RollingStats(Step):
    """Add rolling statistics of one column for each window size, with names such as ``close_std20``.

    Every statistic requires a full window. ``std`` is the population standard deviation and ``vol`` annualises it.
    ``skew`` and ``kurt`` are bias-corrected. A constant window has standard deviation 0, a null z-score, skewness 0
    and excess kurtosis -3.
    """

    windows: Sequence[int] = (5, 20, 60)
    stats: Sequence[str] = ("mean", "std", "zscore", "vol")
    price_col: str = "close"
    trading_days: int = 252
    drop_na: bool = False

    def __post_init__(self) -> None:
        validate_choices(self.stats, STATISTICS, "statistics")
        validate_counts(
            [*self.windows, self.trading_days], "A window or number of trading days"
        )

    @property
    def back(self) -> int:
        return max(self.windows, default=1) - 1

    @property
    def needs(self) -> list[str]:
        return [self.price_col]

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        column = self.price_col
        windows = sorted(set(self.windows))
        series = series.looking(self.back)
        if set(self.stats) - {"min", "max"}:
            series = add_rolling_moments(series, column, windows)
            series = series.add(
                **{
                    f"_deviation{w}": snap_stddev_to_zero(f"sqrt(_variance{w})")
                    for w in windows
                }
            )
        if set(self.stats) & {"skew", "kurt"}:
            series = series.add(
                **{
                    f"_values{w}": series.rolling("collect_list", column, w)
                    for w in windows
                }
            )
        feature_exprs = {
            f"{column}_{STATISTICS[statistic]}{window}": expr
            for window in windows
            for statistic, expr in self._formulas(series, window).items()
            if statistic in self.stats
        }
        series = series.add_features(**feature_exprs)
        return series.keep_complete(feature_exprs) if self.drop_na else series

    def _formulas(self, series: SeriesFrame, w: int) -> dict[str, str]:
        # Spark's built-in skewness and kurtosis generate methods too large for the JIT and run several times slower.
        def moment_expr(order: int) -> str:
            term = " * ".join([f"(x - _mean{w})"] * order)
            return f"aggregate(_values{w}, 0D, (total, x) -> total + {term}) / {w} / pow(_deviation{w}, {order})"

        skew = f"IF(_deviation{w} = 0, 0, {moment_expr(3)} * sqrt({w * (w - 1)}) / {w - 2})"
        kurt = f"IF(_deviation{w} = 0, -3, ({w + 1} * ({moment_expr(4)} - 3) + 6) * {w - 1} / {(w - 2) * (w - 3)})"
        return {
            "mean": f"_mean{w}",
            "std": f"_deviation{w}",
            "vol": f"_deviation{w} * {double(math.sqrt(self.trading_days))}",
            "zscore": f"try_divide({self.price_col} - _mean{w}, _deviation{w})",
            "min": f"double({series.rolling('min', self.price_col, w)})",
            "max": f"double({series.rolling('max', self.price_col, w)})",
            "skew": skew if w >= 3 else "double(NULL)",
            "kurt": kurt if w >= 4 else "double(NULL)",
        }


@dataclass(frozen=True)
class Lags(Step):
    """Add each column's lagged value (``raw``), difference (``diff``) or return (``pct``) for each lag.

    ``pct`` forward-fills nulls first; the other kinds propagate them.
    """

    lags: Sequence[int] = (1, 5)
    columns: Sequence[str] | None = None
    kind: str = "raw"
    drop_na: bool = False

    def __post_init__(self) -> None:
        validate_choices([self.kind], LAG_KINDS, "lag kind")
        validate_counts(self.lags, "A lag")

    @property
    def back(self) -> int:
        return max(self.lags, default=0)

    @property
    def needs(self) -> Sequence[str]:
        return self.columns or ["close"]

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        source_cols = {name: name for name in self.needs}
        if self.kind == "pct":
            source_cols |= {
                name: f"_filled_{name}"
                for name in self.needs
                if name not in series.never_null
            }
            series = series.fill_forward(
                **{
                    source: name
                    for name, source in source_cols.items()
                    if source != name
                }
            )
        series, feature_exprs = series.looking(self.back), {}
        for name, source in source_cols.items():
            for lag in sorted(set(self.lags)):
                lagged = f"double(lag({source}, {lag}) {series.over()})"
                exprs = {
                    "raw": lagged,
                    "diff": f"{source} - {lagged}",
                    "pct": f"{safe_divide(source, lagged)} - 1",
                }
                feature_exprs[f"{name}_{LAG_KINDS[self.kind]}{lag}"] = exprs[self.kind]
        series = series.add_features(**feature_exprs)
        return series.keep_complete(feature_exprs) if self.drop_na else series


@dataclass(frozen=True)
class Regime(Step):
    """Add a ``regime`` column that compares the short and long moving averages.

    The value is 1 if the short average is more than ``pct_band`` above the long one, -1 if it is more than
    ``pct_band`` below, and 0 otherwise. Warm-up rows are 0, unless ``drop_na`` drops the first ``long_win`` rows.
    """

    short_win: int = 20
    long_win: int = 60
    pct_band: float = 0.01
    one_hot: bool = True
    price_col: str = "close"
    drop_na: bool = False

    def __post_init__(self) -> None:
        validate_counts([self.short_win], "The short window")
        validate_counts([self.long_win], "The long window", least=self.short_win + 1)

    @property
    def back(self) -> int:
        return self.long_win

    @property
    def needs(self) -> list[str]:
        return [self.price_col]

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        series = series.looking(self.back)
        with_averages = series.add(
            _short=series.rolling_mean(self.price_col, self.short_win),
            _long=series.rolling_mean(self.price_col, self.long_win),
            _row=f"row_number() {series.over()}",
        )
        rel_gap = safe_divide("_short - _long", "_long")
        labelled = with_averages.add_features(
            regime=f"tinyint(IF(abs({rel_gap}) > {double(self.pct_band + _BAND_TOLERANCE)}, sign({rel_gap}), 0))"
        )
        if self.one_hot:
            labelled = labelled.add_features(
                **{name: f"tinyint(regime = {v})" for name, v in REGIME_FLAGS.items()}
            )
        return labelled.keep(f"_row > {self.long_win}") if self.drop_na else labelled
