"""Low-cost profiling statistics for the store, computed from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate
from barloom.functions.numbers import double
from barloom.functions.times import utc_date
from barloom.operators.skew import salted_join
from barloom.schemas import SERIES_KEY
from barloom.session import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14


def compute_volume_fences(prices: DataFrame, outlier_k: float = 1.5) -> DataFrame:
    """Return each series' approximate volume quartiles, Tukey fences, and exact count of bars outside the fences."""
    volumes = prices.selectExpr(
        *SERIES_KEY, "date_time", "double(coalesce(volume, 0)) AS volume"
    )
    quartiles_expr = (
        f"percentile_approx(volume, array(0.25, 0.75), {QUANTILE_ACCURACY})"
    )
    quartiles = aggregate(
        volumes,
        SERIES_KEY,
        n_bars="count(*)",
        q1=f"{quartiles_expr}[0]",
        q3=f"{quartiles_expr}[1]",
    )
    scaled_iqr = f"{double(outlier_k)} * (q3 - q1)"
    # Materialize because the sketch is non-deterministic, and the outlier count must match the returned fences.
    fences = materialize(
        add_columns(
            quartiles,
            lower_fence=f"q1 - {scaled_iqr}",
            upper_fence=f"q3 + {scaled_iqr}",
        )
    )
    volumes_with_fences = salted_join(volumes, fences, SERIES_KEY, ["date_time"])
    return aggregate(
        volumes_with_fences,
        fences.columns,
        n_outside="count_if(volume NOT BETWEEN lower_fence AND upper_fence)",
    )


def estimate_store_coverage(prices: DataFrame) -> DataFrame:
    """Count bars and estimate distinct instruments and instrument-days, per bar interval and year."""
    dated_bars = add_columns(
        add_columns(prices, day=utc_date("date_time")), bar_year="year(day)"
    )

    def approx_distinct_expr(value_expr: str) -> str:
        return (
            f"hll_sketch_estimate(hll_sketch_agg({value_expr}, {DISTINCT_SKETCH_BITS}))"
        )

    return aggregate(
        dated_bars,
        ["bar_interval", "bar_year"],
        n_bars="count(*)",
        n_instruments=approx_distinct_expr("instrument_id"),
        n_instrument_days=approx_distinct_expr("xxhash64(instrument_id, day)"),
    )
