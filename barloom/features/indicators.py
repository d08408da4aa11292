"""Technical indicators, following their published formulas (Wilder 1978, Granville 1963, Bollinger 2001).

Each indicator is an :class:`IndicatorFormula` of SQL expressions grouped into stages. The step evaluates each stage
for all selected indicators together, so they share window operators. Formulas may reference ``_seen`` (the running
count of non-null closes), ``_previous`` (the previous row's close) and ``_change`` (the change from that close).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from barloom.features.steps import Step, validate_choices, validate_counts
from barloom.functions.numbers import (
    snap_to_zero,
    snap_stddev_to_zero,
    double,
    safe_divide,
)
from barloom.operators.series import SeriesFrame
from barloom.operators.smoothing import (
    DecayedSum,
    add_decayed_sums,
    exponential_average,
    memory,
    span_decay,
)

# Default window size per indicator; None if the indicator has no configurable window.
DEFAULT_WINDOWS = {
    "SMA": 20,
    "EMA": 20,
    "RSI": 14,
    "ATR": 14,
    "OBV": None,
    "HLC3": None,
    "ROC": 10,
    "VOL_STD": 60,
    "BBANDS": 20,
    "PPO": None,
}
PPO_FAST, PPO_SLOW, PPO_SIGNAL = 12, 26, 9
BOLLINGER_NUM_STD = 2
# Smoothed gains and losses below this are close to underflow, so their ratio is numerically unreliable.
_UNDERFLOW_THRESHOLD = 1e-280


@dataclass(frozen=True)
class IndicatorFormula:
    """An indicator's expressions in evaluation order, and their lookback in rows (``back``).

    ``carry`` handles computations with unbounded lookback. It trims the overlap rows consumed by window functions,
    so it must run last.
    """

    windows: Callable[[SeriesFrame], dict[str, str]] = lambda series: {}
    smoothed: dict[str, DecayedSum] = field(default_factory=dict)
    outputs: dict[str, str] = field(default_factory=dict)
    finish: Callable[[SeriesFrame], SeriesFrame] = lambda series: series
    carry: Callable[[SeriesFrame], SeriesFrame] = lambda series: series
    back: int = 0
    needs: tuple[str, ...] = ("close",)


def _build_sma(window: int) -> IndicatorFormula:
    return IndicatorFormula(
        windows=lambda series: {"_sma": series.rolling_mean("close", window)},
        outputs={f"sma{window}": "_sma"},
        back=window - 1,
    )


def _build_ema(window: int) -> IndicatorFormula:
    return IndicatorFormula(
        smoothed={"_ema": exponential_average("close", window, "_seen")},
        outputs={f"ema{window}": f"IF(_seen >= {window}, _ema, NULL)"},
        back=memory(span_decay(window)),
    )


def _build_rsi(window: int) -> IndicatorFormula:
    """Build the RSI: smoothed gains as a percentage of smoothed gains plus losses, or 100 until the first loss.

    While the close is flat, gains and losses decay at the same rate, so the RSI stays constant indefinitely.
    """
    name, decay = f"rsi{window}", 1 - 1 / window
    rsi_expr = "IF(_loss = 0, 100, 100 * (_gain / (_gain + _loss)))"

    def forward_fill_on_underflow(series: SeriesFrame) -> SeriesFrame:
        if not decay:
            return series
        filled = series.fill_forward(
            _strength=f"IF(_gain + _loss < {double(_UNDERFLOW_THRESHOLD)}, NULL, {rsi_expr})"
        )
        return filled.add(
            **{name: f"IF({name} IS NULL, NULL, coalesce(_strength, 100))"}
        )

    return IndicatorFormula(
        smoothed={
            "_gain": DecayedSum(
                f"IF(_change < 0, 0, _change) / {window}", decay, "_seen"
            ),
            "_loss": DecayedSum(
                f"IF(_change > 0, 0, -_change) / {window}", decay, "_seen"
            ),
        },
        outputs={name: f"IF(_seen >= {window}, {rsi_expr}, NULL)"},
        carry=forward_fill_on_underflow,
        back=memory(decay) + 1,
    )


def _build_atr(window: int) -> IndicatorFormula:
    """Build the ATR: 0 until the window is full, then Wilder smoothing seeded with the mean true range."""
    decay = 1 - 1 / window
    true_range = "IF(close IS NULL, NULL, greatest(high - low, abs(high - _previous), abs(low - _previous)))"
    # Scale up the warm-up ranges to offset their later decay, so the first ATR value is a simple mean.
    impulse = f"{true_range} / {window} * IF(_seen < {window}, pow({double(decay)}, _seen - {window}), 1)"
    return IndicatorFormula(
        smoothed={"_range": DecayedSum(impulse, decay, "_seen")},
        outputs={f"atr{window}": f"IF(_seen >= {window}, _range, 0)"},
        back=memory(decay) + window,
        needs=("high", "low", "close"),
    )


def _build_obv(_: None) -> IndicatorFormula:
    """Build the OBV: a running sum of volume, negated where the close fell. A null volume nulls only its own row."""

    def add_running_total(series: SeriesFrame) -> SeriesFrame:
        # Sum bigint volumes as decimals, so an overflow nulls only the rows where the total is out of range.
        volume_type = dict(series.rows.dtypes)["volume"]
        volume = "CAST(volume AS DECIMAL(19))" if volume_type == "bigint" else "volume"
        with_total = series.running_sum(obv=f"IF(_change < 0, -{volume}, {volume})")
        return with_total.add(
            obv=f"IF(volume IS NULL, NULL, try_cast(obv AS {volume_type}))"
        )

    return IndicatorFormula(
        outputs={"obv": "volume"},
        carry=add_running_total,
        back=1,
        needs=("close", "volume"),
    )


def _build_hlc3(_: None) -> IndicatorFormula:
    return IndicatorFormula(
        outputs={"hlc3": "(high + low + close) / 3"}, needs=("high", "low", "close")
    )


def _build_roc(window: int) -> IndicatorFormula:
    return IndicatorFormula(
        windows=lambda series: {"_earlier": f"lag(close, {window}) {series.over()}"},
        outputs={f"roc{window}": safe_divide("100 * (close - _earlier)", "_earlier")},
        back=window,
    )


def _build_relative_volatility(window: int) -> IndicatorFormula:
    return IndicatorFormula(
        windows=lambda series: {
            "_volatility": series.rolling("stddev_samp", "close", window)
        },
        outputs={
            f"vol_std{window}": safe_divide(snap_stddev_to_zero("_volatility"), "close")
        },
        back=window - 1,
    )


def _build_bollinger_bands(window: int) -> IndicatorFormula:
    width = f"{BOLLINGER_NUM_STD} * {snap_stddev_to_zero('_deviation')}"
    return IndicatorFormula(
        windows=lambda series: {
            "_middle": series.rolling_mean("close", window),
            "_deviation": series.rolling("stddev_pop", "close", window),
        },
        outputs={
            f"bbu{window}": f"_middle + {width}",
            f"bbm{window}": "_middle",
            f"bbl{window}": f"_middle - {width}",
        },
        back=window - 1,
    )


def _build_ppo(_: None) -> IndicatorFormula:
    """Build the PPO: the percentage difference between a fast and a slow EMA, with its signal line and histogram."""

    def add_signal(series: SeriesFrame) -> SeriesFrame:
        with_count = series.add(
            _seen_ppo=f"count(ppo) {series.over('ROWS UNBOUNDED PRECEDING')}"
        )
        smoothed = add_decayed_sums(
            with_count, _signal=exponential_average("ppo", PPO_SIGNAL, "_seen_ppo")
        )
        signal = f"IF(_seen_ppo >= {PPO_SIGNAL}, _signal, NULL)"
        return smoothed.add_features(ppo_sig=signal, ppo_hist=f"ppo - {signal}")

    return IndicatorFormula(
        smoothed={
            "_fast": exponential_average("close", PPO_FAST, "_seen"),
            "_slow": exponential_average("close", PPO_SLOW, "_seen"),
        },
        outputs={
            "ppo": f"IF(_seen >= {PPO_SLOW}, try_divide(100 * (_fast - _slow), _slow), NULL)"
        },
        finish=add_signal,
        back=memory(span_decay(PPO_SLOW)) + memory(span_decay(PPO_SIGNAL)),
    )


_FORMULA_BUILDERS = {
    "SMA": _build_sma,
    "EMA": _build_ema,
    "RSI": _build_rsi,
    "ATR": _build_atr,
    "OBV": _build_obv,
    "HLC3": _build_hlc3,
    "ROC": _build_roc,
    "VOL_STD": _build_relative_volatility,
    "BBANDS": _build_bollinger_bands,
    "PPO": _build_ppo,
}


@dataclass(frozen=True)
class Indicators(Step):
    """Add indicators, given as a list of names or a mapping from name to window size.

    Column names are the lowercase indicator name plus its window size, such as ``rsi14``. ``drop_na`` drops rows in
    which any new column is null.
    """

    indicators: Sequence[str] | Mapping[str, int | None] = ("SMA", "ATR")
    drop_na: bool = False

    def __post_init__(self) -> None:
        validate_choices(self.indicators, DEFAULT_WINDOWS, "indicators")
        validate_counts(
            (window for window in self._windows.values() if window is not None),
            "An indicator's window",
        )

    @property
    def _windows(self) -> dict[str, int | None]:
        requested = (
            self.indicators
            if isinstance(self.indicators, Mapping)
            else dict.fromkeys(self.indicators)
        )
        return {
            name: DEFAULT_WINDOWS[name] if window is None else window
            for name, window in requested.items()
        }

    @property
    def _formulas(self) -> list[IndicatorFormula]:
        return [
            _FORMULA_BUILDERS[name](window) for name, window in self._windows.items()
        ]

    @property
    def back(self) -> int:
        return max((formula.back for formula in self._formulas), default=0)

    @property
    def needs(self) -> list[str]:
        return sorted(
            {column for formula in self._formulas for column in formula.needs}
        )

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        series, formulas, input_cols = (
            series.looking(self.back),
            self._formulas,
            series.features,
        )
        series = series.add(
            _seen=f"count(close) {series.over('ROWS UNBOUNDED PRECEDING')}",
            _previous=f"lag(close) {series.over()}",
            **{name: sql for f in formulas for name, sql in f.windows(series).items()},
        ).add(_change=snap_to_zero("close - coalesce(_previous, close)"))
        series = add_decayed_sums(
            series,
            **{name: term for f in formulas for name, term in f.smoothed.items()},
        )
        series = series.add_features(
            **{name: sql for f in formulas for name, sql in f.outputs.items()}
        )
        for formula in formulas:
            series = formula.finish(series)
        for formula in formulas:
            series = formula.carry(series)
        return (
            series.keep_complete(
                name for name in series.features if name not in input_cols
            )
            if self.drop_na
            else series
        )
