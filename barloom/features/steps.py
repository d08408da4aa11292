"""The feature step base class, with helpers to build input series, run steps and validate parameters."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, TimestampNTZType

from barloom.functions.columns import add_columns, comma_join, literal
from barloom.functions.numbers import finite_or_null
from barloom.functions.times import local_to_timestamp
from barloom.operators.series import SeriesFrame
from barloom.schemas import BAR_VALUES, PRICES, SERIES_KEY
from barloom.sources.tables import require_columns


class Step(ABC):
    """A transformation of multiple time series. Parameters are validated at construction, before any data is read."""

    @property
    def back(self) -> int:
        """Lookback: the number of preceding rows an output row depends on, excluding running totals."""
        return 0

    @property
    def ahead(self) -> int:
        """Lookahead: the number of following rows an output row depends on."""
        return 0

    @property
    def is_causal(self) -> bool:
        """Whether each output row is independent of later bars."""
        return self.ahead == 0

    @property
    def needs(self) -> Sequence[str]:
        """The required input columns."""
        return ()

    @abstractmethod
    def apply(self, series: SeriesFrame) -> SeriesFrame:
        """Transform the series."""

    def inputs(self, series: SeriesFrame) -> str:
        """Return SQL for a row's model input vector, used when this is the final step."""
        return input_vector_expr(series.features)


def input_vector_expr(features: Sequence[str]) -> str:
    """Return SQL that assembles the feature columns into the ``inputs`` array."""
    return f"CAST(array({comma_join(f'double({name})' for name in features)}) AS array<double>)"


def run_steps(series: SeriesFrame, *steps: Step) -> SeriesFrame:
    """Apply steps in order. They share one shuffle until a step drops rows."""
    for index, step in enumerate(steps):
        remaining_steps = steps[index:]
        lookback = sum(s.back for s in remaining_steps)
        lookahead = sum(s.ahead for s in remaining_steps)
        if lookback or lookahead or not series.layout:
            series = series.reserve(lookback, lookahead)
        require_columns(
            series.rows.columns, step.needs, f"The input of {type(step).__name__}"
        )
        series = step.apply(series)
    return series


def series_from_prices(
    prices: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> SeriesFrame:
    """Build series from bars with non-null prices, as in the store. Prices are cast to double; volume keeps its type."""
    df = prices.selectExpr(
        *keys,
        "date_time",
        *(f"double({price}) AS {price}" for price in PRICES),
        "volume",
    )
    return SeriesFrame(df, tuple(keys), BAR_VALUES, frozenset(PRICES))


def fill_null_volume(series: SeriesFrame) -> SeriesFrame:
    """Fill null volume with 0, matching how the models treat it."""
    return series.add(volume="coalesce(double(volume), 0D)")


def series_from_table(
    df: DataFrame, keys: Sequence[str], timezone: str = "UTC"
) -> SeriesFrame:
    """Build series from any table with a ``date_time`` column, using every numeric non-key column as a feature.

    Rows with a null timestamp or key are dropped, timezone-naive timestamps are interpreted in ``timezone``, and NaN
    and infinite values become null.
    """
    numeric_cols = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in keys
    ]
    cast_exprs = {name: finite_or_null(f"double({name})") for name in numeric_cols}
    if isinstance(df.schema["date_time"].dataType, TimestampNTZType):
        cast_exprs["date_time"] = local_to_timestamp("date_time", literal(timezone))
    return SeriesFrame(
        add_columns(df.dropna(subset=[*keys, "date_time"]), **cast_exprs),
        tuple(keys),
        tuple(numeric_cols),
    )


def validate_choices(
    values: Iterable[object], allowed: Collection[object], label: str
) -> None:
    if unknown := [value for value in values if value not in allowed]:
        raise ValueError(f"Unknown {label} {unknown}; choose from {list(allowed)}")


def validate_counts(values: Iterable[object], label: str, least: int = 1) -> None:
    if invalid := [
        value for value in values if not isinstance(value, int) or value < least
    ]:
        raise ValueError(
            f"{label} must be a whole number of at least {least}, not {invalid[0]!r}"
        )
