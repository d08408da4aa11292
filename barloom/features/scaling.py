"""Fitted feature steps: per-series scaling, and PCA pooled across all series.

Steps are fitted on the rows where ``is_train`` is true, or on all rows if that column is absent. The fitted parameters
are a numeric array. Storing them in the ``feature_fits`` table and joining them to later bars transforms those bars
exactly like the training rows, with a single join for any number of fits.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from barloom.features.steps import Step, validate_choices, validate_counts
from barloom.functions.columns import add_columns, aggregate, comma_join
from barloom.functions.numbers import TOLERANCE, double
from barloom.operators.least_squares import (
    FactoredGroup,
    compute_partial_factors,
    solve_factors,
)
from barloom.operators.series import SeriesFrame
from barloom.session import materialize

# The per-column aggregates required to fit each scaling method.
SCALING_METHODS = {
    "minmax": ("min", "max"),
    "standard": ("min", "max", "mean", "stddev_pop"),
}


def series_name_expr(keys: Sequence[str]) -> str:
    """Return SQL for the series name that fitted parameters are stored under. The name is empty for a pooled fit."""
    return f"concat_ws({comma_join([repr('/'), *keys])})"


class FittedStep(Step):
    is_causal = False
    # Whether all series share a single fit.
    is_pooled = False

    @abstractmethod
    def learn(self, series: SeriesFrame) -> DataFrame:
        """Return the keys and ``_learned`` parameters of each series with training data, or a single row if pooled."""

    @abstractmethod
    def use(self, series: SeriesFrame) -> SeriesFrame:
        """Transform rows using the fitted parameters in their ``_learned`` column."""

    def use_new_fit(self, series: SeriesFrame, params_df: DataFrame) -> SeriesFrame:
        return self.use(series.attach(params_df)).drop("_learned")

    def fit(self, series: SeriesFrame) -> tuple[SeriesFrame, DataFrame]:
        """Fit the step and return the transformed series with the ``learned`` parameters for each ``series`` name."""
        series = series.for_reuse()
        params_df = materialize(self.learn(series))
        name = series_name_expr([] if self.is_pooled else series.keys)
        return self.use_new_fit(series, params_df), params_df.selectExpr(
            f"{name} AS series", "_learned AS learned"
        )

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        return self.fit(series)[0]


def _is_train_expr(series: SeriesFrame) -> str:
    return "is_train" if "is_train" in series.rows.columns else "true"


@dataclass(frozen=True)
class Scale(FittedStep):
    """Min-max scale each feature to ``feature_range``, or standardise it, using its own series' training rows.

    The fitted parameters are an offset and a divisor per feature. Constant columns are only shifted. Values are not
    clipped, and series without training rows are dropped.
    """

    method: str = "minmax"
    feature_range: Sequence[float] = (0, 1)

    def __post_init__(self) -> None:
        validate_choices([self.method], SCALING_METHODS, "scaling method")
        if (
            len(self.feature_range) != 2
            or self.feature_range[0] >= self.feature_range[1]
        ):
            raise ValueError("feature_range must be a lower and a higher number")

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        """Fit and transform with per-series window aggregates, avoiding a separate pass when the fit is not stored."""
        statistics = self._statistics(series)
        scaled = {
            name: self._scaled(name, *self._terms(name)) for name in series.features
        }
        return (
            series.add_totals(**statistics)
            .keep_series("_n_train > 0")
            .add(**scaled)
            .drop(*statistics)
        )

    def learn(self, series: SeriesFrame) -> DataFrame:
        param_exprs = comma_join(
            expr for name in series.features for expr in self._terms(name)
        )
        stats_df = series.totals(**self._statistics(series)).filter("_n_train > 0")
        return stats_df.selectExpr(
            *series.keys, f"CAST(array({param_exprs}) AS array<double>) AS _learned"
        )

    def use(self, series: SeriesFrame) -> SeriesFrame:
        return series.add(
            **{
                name: self._scaled_at(name, str(index))
                for index, name in enumerate(series.features)
            }
        )

    def learn_arrays(
        self, train_df: DataFrame, keys: Sequence[str], array_expr: str
    ) -> DataFrame:
        """Like :meth:`learn`, but fit each position of an array whose length may vary between keys."""
        exploded_df = train_df.selectExpr(
            *keys, f"posexplode({array_expr}) AS (place, cell)"
        )
        statistics = {
            f"_cell_{function}": f"{function}(cell)"
            for function in SCALING_METHODS[self.method]
        }
        params = f"sort_array(collect_list(struct(place, array({comma_join(self._terms('cell'))}) AS terms))).terms"
        return aggregate(
            aggregate(exploded_df, [*keys, "place"], **statistics),
            keys,
            _learned=f"flatten({params})",
        )

    def scaled_array(self, array_expr: str) -> str:
        """Return SQL that scales an array using the row's ``_learned`` parameters."""
        return f"transform({array_expr}, (cell, place) -> {self._scaled_at('cell', 'place')})"

    def _statistics(self, series: SeriesFrame) -> dict[str, str]:
        is_train = _is_train_expr(series)
        return {"_n_train": f"count(IF({is_train}, 1, NULL))"} | {
            f"_{name}_{function}": f"{function}(IF({is_train}, double({name}), NULL))"
            for name in series.features
            for function in SCALING_METHODS[self.method]
        }

    def _terms(self, name: str) -> tuple[str, str]:
        """Return SQL for a column's offset and divisor, derived from its statistics."""
        minimum = f"_{name}_min"
        span = f"(_{name}_max - _{name}_min)"
        offset, divisor = (
            (f"_{name}_mean", f"_{name}_stddev_pop")
            if self.method == "standard"
            else (minimum, span)
        )
        return (
            f"IF({span} < {TOLERANCE}, {minimum}, {offset})",
            f"IF({span} < {TOLERANCE}, 1, {divisor})",
        )

    def _scaled_at(self, value: str, index: str) -> str:
        return self._scaled(
            value, f"get(_learned, 2 * {index})", f"get(_learned, 2 * {index} + 1)"
        )

    def _scaled(self, value: str, offset: str, divisor: str) -> str:
        low, high = (0, 1) if self.method == "standard" else self.feature_range
        return f"{double(low)} + try_divide({double(high - low)} * ({value} - {offset}), {divisor})"


@dataclass(frozen=True)
class PrincipalComponents(FittedStep):
    """Replace the features with their principal components ``pc1``, ``pc2``, and so on.

    The fitted parameters are the feature means followed by each principal axis in order. Each axis has unit length
    and is oriented so that its largest loading is positive. Rows with a null feature are excluded from the fit and
    get null components.
    """

    n_components: int | None = None
    is_pooled = True

    def __post_init__(self) -> None:
        validate_counts(
            [] if self.n_components is None else [self.n_components],
            "The number of components",
        )

    def learn(self, series: SeriesFrame) -> DataFrame:
        n_features = len(series.features)
        if (self.n_components or 0) > n_features:
            raise ValueError(
                f"Cannot find {self.n_components} components in {n_features} features"
            )
        train_df = add_columns(
            series.result()
            .filter(_is_train_expr(series))
            .dropna(subset=series.features),
            pool="0",
        )
        factors = compute_partial_factors(
            train_df, ["pool"], f"array(1D, {comma_join(series.features)})"
        )
        fitted = solve_factors(
            factors, ["pool"], _compute_pca_params, "numbers array<double>"
        )
        return fitted.selectExpr(
            f"slice(numbers, 1, {n_features * (1 + (self.n_components or n_features))}) AS _learned"
        )

    def use(self, series: SeriesFrame) -> SeriesFrame:
        return self._project(series, lambda index: f"get(_learned, {index})")

    def use_new_fit(self, series: SeriesFrame, params_df: DataFrame) -> SeriesFrame:
        if (params_row := params_df.first()) is None:
            return self._project(series.keep_series("false"), lambda index: "0D")
        return self._project(
            series, lambda index: double(params_row["_learned"][index])
        )

    def _project(
        self, series: SeriesFrame, param_expr: Callable[[int], str]
    ) -> SeriesFrame:
        n_features = len(series.features)
        centred = {
            f"_centred_{name}": f"{name} - {param_expr(index)}"
            for index, name in enumerate(series.features)
        }
        components = {
            f"pc{axis}": " + ".join(
                f"{param_expr(index)} * {name}"
                for index, name in enumerate(centred, axis * n_features)
            )
            for axis in range(1, 1 + (self.n_components or n_features))
        }
        return (
            series.add(**centred)
            .add(**components)
            .drop(*centred)
            .with_features(components)
        )


def _compute_pca_params(group: FactoredGroup) -> tuple[np.ndarray]:
    axes = np.linalg.svd(group.factor[1:, 1:])[2]
    largest_loadings = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
    )
    return (
        np.append(
            group.factor[0, 1:] / group.factor[0, 0], axes * np.sign(largest_loadings)
        ),
    )
