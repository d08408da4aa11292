"""Exact medians for groups that are too large to sort or buffer in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate, comma_join
from barloom.operators.skew import salted_join
from barloom.session import materialize

SKETCH_ACCURACY = 20_000


def with_exact_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_column: str,
    row_id: Sequence[str],
    /,
    **aggregates: str,
) -> DataFrame:
    """Return one row per key with the median of a non-null ``column`` as ``output_column``, plus any ``aggregates``.

    A quantile sketch gives lower and upper bounds on each group's median. Values outside the bounds are only counted,
    and the few inside are ranked. The nearest value beyond each bound is also kept, in case it is a middle value.
    ``df`` is read more than once; ``row_id`` lists the columns that uniquely identify its rows.
    """
    margin = 2 / SKETCH_ACCURACY
    bounds_expr = f"percentile_approx({column}, array({0.5 - margin}, {0.5 + margin}), {SKETCH_ACCURACY})"
    summary = materialize(aggregate(df, keys, _bracket=bounds_expr, **aggregates))
    with_bounds = salted_join(df, summary.select(*keys, "_bracket"), keys, row_id)
    binned = add_columns(
        with_bounds,
        _lump=f"""CASE WHEN {column} < _bracket[0] THEN double('-inf')
                       WHEN {column} > _bracket[1] THEN double('inf') ELSE {column} END""",
    )
    histogram = aggregate(
        binned,
        [*keys, "_lump"],
        _count="count(*)",
        _low=f"min({column})",
        _high=f"max({column})",
    )
    window_prefix = f"PARTITION BY {comma_join(keys)} ORDER BY _lump ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative = add_columns(
        histogram,
        _through=f"sum(_count) OVER ({window_prefix} CURRENT ROW)",
        _total=f"sum(_count) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
    )
    median_bins = cumulative.filter(
        "2 * _through >= _total AND 2 * (_through - _count) <= _total"
    )
    medians = aggregate(
        median_bins,
        keys,
        **{output_column: "avg(IF(_lump = double('-inf'), _high, _low))"},
    )
    return summary.drop("_bracket").join(medians, list(keys))
