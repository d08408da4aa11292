"""Final pipeline steps that convert features to the input format of each model family."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from barloom.features.cleaning import FILL_METHODS, impute
from barloom.features.scaling import SCALING_METHODS, Scale
from barloom.features.steps import Step, validate_choices, validate_counts
from barloom.functions.columns import comma_join
from barloom.functions.numbers import TOLERANCE
from barloom.operators.series import SeriesFrame

SQL_TYPES = {"float32": "float", "float64": "double"}

# Classify features by name as price levels, price differences (spreads) or volumes.
_PRICE_LEVEL_PATTERN = re.compile(
    r"open|high|low|hlc3|(sma|ema|bb[uml]|close_(mean|min|max|lag))\d+"
)
_SPREAD_PATTERN = re.compile(r"(atr|close_(std|vol|diff))\d+")
_VOLUME_PATTERN = re.compile(r"volume|obv|volume_(lag|diff)\d+")


@dataclass(frozen=True)
class HandleNulls(Step):
    """Optionally impute null features for tree models, then drop rows with remaining nulls unless ``keep_na``."""

    fillna: str | None = None
    keep_na: bool = False

    def __post_init__(self) -> None:
        validate_choices([self.fillna], (*FILL_METHODS, None), "fill method")

    @property
    def is_causal(self) -> bool:
        return self.fillna in (None, "ffill")

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        if self.fillna:
            series = impute(
                series, self.fillna, **{name: name for name in series.features}
            )
        return series if self.keep_na else series.keep_complete(series.features)


@dataclass(frozen=True)
class Difference(Step):
    """Replace the features with the lag-``diff_order`` difference of a column or its log, for autoregressive models."""

    diff_order: int = 1
    use_log: bool = False
    target_col: str = "close"
    drop_na: bool = True

    def __post_init__(self) -> None:
        validate_counts([self.diff_order], "diff_order")

    @property
    def back(self) -> int:
        return self.diff_order

    @property
    def needs(self) -> list[str]:
        return [self.target_col]

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        column = self.target_col
        name = f"{self.target_col}_diff{self.diff_order}"
        level = (
            f"IF({column} < {TOLERANCE}, NULL, ln({column}))"
            if self.use_log
            else f"double({column})"
        )
        series = series.looking(self.back).add(_level=level)
        series = series.add(
            **{name: f"_level - lag(_level, {self.diff_order}) {series.over()}"}
        ).with_features([name])
        return series.keep_complete([name]) if self.drop_na else series


@dataclass(frozen=True)
class TrainingSequences(Step):
    """Build sliding-window training samples for recurrent models.

    ``sample_values`` holds the scaled features of the last ``seq_len`` rows, oldest first, and ``first_time`` is the
    timestamp of the oldest. The last row of a series produces no sample because it has no next value to predict.
    Samples containing a null are dropped unless ``keep_na`` is set. The output is ``seq_len`` times the size of the
    input and is built after the last shuffle.
    """

    seq_len: int = 60
    scaler: str | None = "minmax"
    keep_na: bool = False
    dtype: str = "float32"
    ahead = 1
    is_causal = False

    def __post_init__(self) -> None:
        validate_counts([self.seq_len], "seq_len")
        validate_choices([self.scaler], (*SCALING_METHODS, None), "scaling method")
        validate_choices([self.dtype], SQL_TYPES, "dtype")

    @property
    def back(self) -> int:
        return self.seq_len - 1

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        if self.scaler:
            series = Scale(self.scaler).apply(series)
        vector = f"CAST(array({comma_join(series.features)}) AS array<{SQL_TYPES[self.dtype]}>)"
        is_valid = (
            "true"
            if self.keep_na
            else " AND ".join(f"{name} IS NOT NULL" for name in series.features)
        )
        series = series.looking(self.back, self.ahead).add(
            _vector=f"IF({is_valid}, {vector}, NULL)"
        )
        samples = series.add(
            first_time=f"lag(date_time, {self.back}) {series.over()}",
            sample_values=f"collect_list(_vector) {series.trailing(self.seq_len)}",
            _next_time=f"lead(date_time) {series.over()}",
        )
        complete_samples = samples.keep(
            f"size(sample_values) = {self.seq_len} AND _next_time IS NOT NULL"
        )
        return complete_samples.with_features(["first_time", "sample_values"])


@dataclass(frozen=True)
class PriceAnchor(Step):
    """Preserve the unscaled close as ``last_close`` and a spread column as ``unit``, the unit of a price move."""

    unit: str = "close_std20"

    @property
    def needs(self) -> list[str]:
        return ["close", self.unit]

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        return series.add(
            last_close="close", unit=f"greatest({self.unit}, {TOLERANCE})"
        )


@dataclass(frozen=True)
class ServingSequences(Step):
    """Build inference inputs for recurrent models: the :class:`PriceAnchor` columns and a trailing feature window.

    Unlike :class:`TrainingSequences`, this also produces inputs for the last row of a series. Rows without a full
    window of ``seq_len`` null-free rows are dropped.
    """

    seq_len: int = 60
    needs = ("last_close", "unit")

    def __post_init__(self) -> None:
        validate_counts([self.seq_len], "seq_len")

    @property
    def back(self) -> int:
        return self.seq_len - 1

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in series.features)
        vector = f"IF({is_complete}, CAST(array({comma_join(series.features)}) AS array<float>), NULL)"
        series = series.looking(self.back).add(_vector=vector)
        windowed = series.add(
            _recent=f"collect_list(_vector) {series.trailing(self.seq_len)}"
        )
        return windowed.keep(f"size(_recent) = {self.seq_len}")

    def inputs(self, series: SeriesFrame) -> str:
        return "concat(array(double(last_close), double(unit)), CAST(flatten(_recent) AS array<double>))"


@dataclass(frozen=True)
class SelectFeatures(Step):
    """Select ``columns`` as the only features, in the given order."""

    columns: Sequence[str]

    def __post_init__(self) -> None:
        if isinstance(self.columns, str) or not self.columns:
            raise ValueError("columns must be a list of at least one name")

    @property
    def needs(self) -> Sequence[str]:
        return self.columns

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        return series.with_features(self.columns)


@dataclass(frozen=True)
class DowncastFeatures(Step):
    """Cast every feature to single precision, halving the size of a feature table."""

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        return series.add(**{name: f"float({name})" for name in series.features})


@dataclass(frozen=True)
class RelativeToClose(Step):
    """Build ``rel_*`` features that are independent of the price level, for models shared across instruments.

    Prices become offsets from the close. These offsets and the spreads are divided by ``price_unit``, the value of
    the spread column ``unit``. Volumes get a signed log transform. ``close`` and ``price_unit`` remain features
    because they are needed to convert a predicted move back to a price.
    """

    unit: str = "close_std20"

    @property
    def needs(self) -> list[str]:
        return ["close", self.unit]

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        relative_exprs = {
            f"rel_{name}": self._relative(name) for name in series.features
        }
        with_unit = series.add(price_unit=f"greatest(abs({self.unit}), {TOLERANCE})")
        return with_unit.add(**relative_exprs).with_features(
            [*relative_exprs, "close", "price_unit"]
        )

    @staticmethod
    def _relative(name: str) -> str:
        if name == "close" or _SPREAD_PATTERN.fullmatch(name):
            return f"{name} / price_unit"
        if _PRICE_LEVEL_PATTERN.fullmatch(name):
            return f"({name} - close) / price_unit"
        return (
            f"sign({name}) * log1p(abs({name}))"
            if _VOLUME_PATTERN.fullmatch(name)
            else f"double({name})"
        )
