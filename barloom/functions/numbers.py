"""Numeric guards and error metrics. Job outputs represent missing values only as null."""

from __future__ import annotations

# Stored prices have six decimals, so computed prices closer than this differ only by floating-point noise.
TOLERANCE = 1e-8
# The minimum denominator of a relative error, which keeps it finite when the actual value is zero.
MIN_DIVISOR = 2.0**-52


def double(value: float) -> str:
    """Format ``value`` as a SQL double literal; a plain ``1.5`` would be parsed as a decimal."""
    return f"{float(value)!r}D"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def snap_to_zero(difference: str) -> str:
    """Set a price difference to exactly 0 if it is within the tolerance."""
    return f"IF(abs({difference}) < {TOLERANCE}, 0D, {difference})"


def snap_stddev_to_zero(stddev: str) -> str:
    """Set a standard deviation to 0 if it is below half the tolerance, as it is for values equal within tolerance."""
    return f"IF({stddev} < {TOLERANCE / 2}, 0D, {stddev})"


def safe_divide(value: str, price: str) -> str:
    """Return ``value / price``, or null if the price is within the tolerance of zero."""
    return f"IF(abs({price}) < {TOLERANCE}, NULL, try_divide({value}, {price}))"


def parse_number(text: str) -> str:
    """Parse a finite decimal number, allowing an exponent and surrounding whitespace. Invalid input returns null."""
    pattern = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
    return finite_or_null(
        f"IF({text} RLIKE r'{pattern}', try_cast({text} AS DOUBLE), NULL)"
    )


def relative_error(actual: str, predicted: str) -> str:
    """Return the absolute error as a fraction of the actual value."""
    return (
        f"abs({actual} - {predicted}) / greatest(abs({actual}), {double(MIN_DIVISOR)})"
    )


def mape(actual: str, predicted: str, where: str = "true", over: str = "") -> str:
    """Aggregate the mean absolute percentage error, as a fraction, over rows where both values are non-null."""
    return f"avg(IF({where}, {relative_error(actual, predicted)}, NULL)) {over}"


def rmse(actual: str, predicted: str, where: str = "true", over: str = "") -> str:
    """Aggregate the root mean squared error over rows where both values are non-null."""
    return f"sqrt(avg(IF({where}, pow({actual} - {predicted}, 2), NULL)) {over})"


def sorted_quantile(values: str, quantile: float) -> str:
    """Return the linearly interpolated quantile of a sorted array, or null if it is empty."""
    position = f"({double(quantile)} * (size({values}) - 1))"
    lower, upper = (
        f"get({values}, int({round_fn}({position})))" for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({position} - floor({position})))"


def array_mean(values: str) -> str:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null = f"array_compact({values})"
    return f"try_divide(aggregate({non_null}, 0D, (total, term) -> total + term), size({non_null}))"


def array_median(values: str) -> str:
    """Return the median of an array's non-null elements, or null if there are none."""
    return sorted_quantile(f"sort_array(array_compact({values}))", 0.5)
