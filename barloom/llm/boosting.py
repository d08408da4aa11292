"""Gradient-boosted decision trees for binary classification, trained and applied entirely in SQL.

Features are binned by quantile, rounding up to the bin edge. One aggregation per tree level sums the gradients and
Hessians of the logistic loss by node, feature and bin, and the best splits are chosen from that small histogram. The
model is a SQL expression, so scoring runs as generated code with no shuffle and no Python.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from math import log

from pyspark.sql import DataFrame, Row

from barloom.functions.columns import add_columns, aggregate, comma_join
from barloom.session import materialize


@dataclass
class _Tree:
    """A decision tree rooted at node 1. Node ``n`` has children ``2n`` (condition true) and ``2n + 1``."""

    conditions: dict[int, str] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def descend(self, leaf_expr: Callable[[int], str], node: int = 1) -> str:
        if node not in self.conditions:
            return leaf_expr(node)
        return f"IF({self.conditions[node]}, {self.descend(leaf_expr, 2 * node)}, {self.descend(leaf_expr, 2 * node + 1)})"


@dataclass(frozen=True)
class BoostedTrees:
    """Training hyperparameters. A split must reduce the loss by ``min_gain``; ``penalty`` is the leaf L2 penalty."""

    n_trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    n_bins: int = 32
    penalty: float = 1.0
    min_gain: float = 0.5
    max_step: float = 4.0

    def fit(self, train_df: DataFrame, features: Sequence[str], label: str) -> str:
        """Train a model and return a SQL expression for the probability that the boolean ``label`` is true.

        ``features`` must be numeric and non-null. An empty training set gives a probability of 0.5. Training stops
        early once no split has enough gain.
        """
        fractions = comma_join(str(i / self.n_bins) for i in range(self.n_bins + 1))
        quantiles = (
            f"array_distinct(percentile({name}, array({fractions})))"
            for name in features
        )
        n_true, n_false, *bin_edges = train_df.selectExpr(
            f"count_if({label})", f"count_if(NOT {label})", *quantiles
        ).first()
        terms = [f"{log((n_true + 0.5) / (n_false + 0.5))}D"]
        if n_true and n_false:
            bin_exprs = {
                name: f"CASE {' '.join(f'WHEN {name} <= {edge}D THEN {edge}D' for edge in edges)} END"
                for name, edges in zip(features, bin_edges)
            }
            binned_df = aggregate(
                add_columns(train_df, **bin_exprs),
                features,
                _n="count(*)",
                _true=f"count_if({label})",
            )
            binned_df = materialize(binned_df)
            for _ in range(self.n_trees):
                tree = self._grow(
                    add_columns(binned_df, _p=_sigmoid_expr(terms)), features
                )
                if not tree.conditions:
                    break
                terms.append(tree.descend(lambda node: f"{tree.values[node]}D"))
        return _sigmoid_expr(terms)

    def _grow(self, binned_df: DataFrame, features: Sequence[str]) -> _Tree:
        # Decimal sums are independent of row order, which keeps the model deterministic.
        gradients_df = add_columns(
            binned_df,
            _gradient="CAST(_n * _p - _true AS decimal(24, 12))",
            _curvature="CAST(_n * _p * (1 - _p) AS decimal(24, 12))",
        )
        tree = _Tree()
        for level in range(self.depth):
            level_df = add_columns(gradients_df, node=tree.descend(str)).filter(
                f"node >= {1 << level}"
            )
            exploded_df = level_df.selectExpr(
                "*", f"posexplode(array({comma_join(features)})) AS (feature, cut)"
            )
            sums = {
                "gradient": "double(sum(_gradient))",
                "curvature": "double(sum(_curvature))",
            }
            histograms = defaultdict(list)
            for bin_row in sorted(
                aggregate(exploded_df, ["node", "feature", "cut"], **sums).collect()
            ):
                histograms[bin_row.node, features[bin_row.feature]].append(bin_row)

            best_gains = defaultdict(lambda: self.min_gain)
            for (node, feature), histogram in histograms.items():
                for gain, threshold, *leaf_values in self._splits(histogram):
                    if gain > best_gains[node]:
                        best_gains[node], tree.conditions[node] = (
                            gain,
                            f"{feature} <= {threshold}D",
                        )
                        tree.values[2 * node], tree.values[2 * node + 1] = leaf_values
            if max(tree.conditions, default=0) < 1 << level:
                break
        return tree

    def _splits(
        self, histogram: Sequence[Row]
    ) -> list[tuple[float, float, float, float]]:
        """Return ``(gain, threshold, left value, right value)`` for each candidate split of a node on one feature."""
        gradients = list(accumulate(bin_row.gradient for bin_row in histogram))
        hessians = list(accumulate(bin_row.curvature for bin_row in histogram))
        parent_gain, _ = self._leaf(gradients[-1], hessians[-1])
        splits = []
        for bin_row, gradient, hessian in zip(histogram[:-1], gradients, hessians):
            left_gain, left_value = self._leaf(gradient, hessian)
            right_gain, right_value = self._leaf(
                gradients[-1] - gradient, hessians[-1] - hessian
            )
            splits.append(
                (
                    left_gain + right_gain - parent_gain,
                    bin_row.cut,
                    left_value,
                    right_value,
                )
            )
        return splits

    def _leaf(self, gradient: float, hessian: float) -> tuple[float, float]:
        """Return the loss reduction from a Newton step on a leaf's rows, and the leaf value."""
        step = -gradient / (hessian + self.penalty)
        return -gradient * step / 2, self.learning_rate * min(
            max(step, -self.max_step), self.max_step
        )


def _sigmoid_expr(terms: Sequence[str]) -> str:
    return f"1 / (1 + exp(-({' + '.join(terms)})))"
