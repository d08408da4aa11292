"""Distributed least squares for many groups of arbitrary size.

The rows of a group can be replaced by the small triangular factor R of their QR decomposition without changing
the least squares solution, and stacked factors can be reduced again (Demmel et al. 2012, "tall and skinny QR").
Each task therefore reduces its own rows and only factors are shuffled, so no task has to hold a whole group.
Unlike the normal equations, QR stays accurate for highly collinear columns such as open, high, low and close.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from math import isqrt
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.functions.columns import comma_join

_RESULTS_PER_BATCH = 4096


class FactoredGroup(NamedTuple):
    """A group's key values, row count and square R factor."""

    key: tuple
    n_rows: int
    factor: np.ndarray


Solver = Callable[[FactoredGroup], tuple]


def compute_partial_factors(
    df: DataFrame, keys: Sequence[str], array_expr: str
) -> DataFrame:
    """Reduce the ``array_expr`` arrays to one R factor per key and task. Array length may vary between keys."""
    matrix = df.selectExpr(
        *keys, "1L AS n_rows", f"{array_expr} AS factor"
    ).sortWithinPartitions(*keys)
    return _reduce_by_key(
        matrix, keys, int, lambda group: (group.factor.ravel(),), "factor array<double>"
    )


def solve_factors(
    factors: DataFrame, keys: Sequence[str], solver: Solver, result_ddl: str
) -> DataFrame:
    """Merge each key's partial factors and return the keys, ``n_rows`` and the output of ``solver``."""
    shuffled = (
        factors.select(*keys, "n_rows", "factor")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "factor")
    )
    return _reduce_by_key(shuffled, keys, isqrt, solver, result_ddl)


def compute_regression_factors(
    df: DataFrame, keys: Sequence[str], features: str, target: str
) -> DataFrame:
    """Compute partial factors for a regression of ``target`` on the ``features`` array and an intercept.

    The features and target must be non-null.
    """
    return compute_partial_factors(
        df, keys, f"concat(array(1D), {features}, array({target}))"
    )


def solve_regressions(factors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``intercept``, ``coefficients``, ``rmse`` and ``is_unique`` (full rank) for each key."""
    result_ddl = (
        "intercept double, coefficients array<double>, rmse double, is_unique boolean"
    )
    return solve_factors(factors, keys, _solve_regression, result_ddl)


def solve_ridges(factors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ridge ``intercept`` and ``coefficients`` for each key and L2 ``penalty``, which must be positive."""
    result_ddl = "intercept double, coefficients array<double>"
    return solve_factors(
        factors, [*keys, "penalty"], _add_ridge_penalty, result_ddl
    ).drop("penalty")


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Regress ``target`` on ``features`` and an intercept per key. See :func:`solve_regressions` for the output."""
    return solve_regressions(
        compute_regression_factors(df, keys, f"array({comma_join(features)})", target),
        keys,
    )


def fitted_value_expr(features: Sequence[str]) -> str:
    """Build the SQL prediction expression for a row joined to its ``intercept`` and ``coefficients``."""
    return " + ".join(
        [
            "intercept",
            *(f"coefficients[{i}] * {feature}" for i, feature in enumerate(features)),
        ]
    )


def solve_linear(
    matrix: np.ndarray, target: np.ndarray, scales: np.ndarray, n_rows: int
) -> tuple[np.ndarray, int]:
    """Return the minimum-norm least squares solution and the rank, using an SVD of the scaled matrix.

    Columns are divided by ``scales``, and singular values at the level of rounding error are discarded.
    """
    scales = np.where(scales > 0, scales, 1.0)
    u, sigma, vt = np.linalg.svd(matrix / scales, full_matrices=False)
    above_tol = sigma > np.finfo(float).eps * min(max(n_rows, 32), 4096)
    return vt[above_tol].T @ (
        u[:, above_tol].T @ target / sigma[above_tol]
    ) / scales, int(above_tol.sum())


def _solve_regression(group: FactoredGroup) -> tuple:
    """Solve ordinary least squares from the R factor of ``[1, features, target]``.

    Below its first row, this is the factor of the centred columns.
    """
    _, n_rows, factor = group
    column_norms = np.linalg.norm(factor[:, 1:-1], axis=0)
    coefficients, rank = solve_linear(
        factor[1:, 1:-1], factor[1:, -1], column_norms, n_rows
    )
    residuals = factor[:, -1] - factor[:, 1:-1] @ coefficients
    rmse = np.linalg.norm(residuals[1:]) / np.sqrt(n_rows)
    return residuals[0] / factor[0, 0], coefficients, rmse, rank == len(coefficients)


def _add_ridge_penalty(group: FactoredGroup) -> tuple:
    """Solve ridge regression by appending one penalty row per coefficient. The intercept is not penalised."""
    (*_, penalty), _, factor = group
    centred = factor[1:, 1:]
    penalised = np.linalg.qr(
        np.vstack([centred, np.sqrt(penalty) * np.eye(len(centred))[:-1]]), mode="r"
    )
    coefficients = np.linalg.solve(penalised[:-1, :-1], penalised[:-1, -1])
    return (factor[0, -1] - factor[0, 1:-1] @ coefficients) / factor[0, 0], coefficients


def _reduce_by_key(
    sorted_df: DataFrame,
    keys: Sequence[str],
    get_width: Callable[[int], int],
    finalize: Solver,
    result_ddl: str,
) -> DataFrame:
    """Reduce each key's rows within a partition to one R factor and apply ``finalize`` to it.

    Partitions must be sorted by key. ``get_width`` maps the length of a flattened matrix to its number of columns.
    """
    schema = StructType(
        [*sorted_df.schema[: len(keys) + 1], *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def reduce_group(key: tuple, blocks: Iterable[tuple]) -> tuple:
        n_rows, factor = 0, 0
        for _, count, values in blocks:
            n_rows = n_rows + count
            width = get_width(values.shape[1])
            stacked = np.vstack(
                [values.reshape(-1, width), np.broadcast_to(factor, (width, width))]
            )
            factor = np.linalg.qr(stacked, mode="r")
        return (*key, n_rows, *finalize(FactoredGroup(key, n_rows, factor)))

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in _iter_key_groups(batch))
        results = (reduce_group(*group) for group in groupby(blocks, itemgetter(0)))
        for chunk in batched(results, _RESULTS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return sorted_df.mapInArrow(reduce_partition, schema)


def _iter_key_groups(batch: pa.RecordBatch) -> Iterator[tuple[tuple, int, np.ndarray]]:
    """Yield the key, original row count and array values for each run of consecutive rows with the same key."""
    *keys, counts = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns[:-1]
    )
    values = batch.columns[-1].flatten().to_numpy(zero_copy_only=False)
    offsets = np.append(0, batch.columns[-1].value_lengths().to_numpy().cumsum())
    key_boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    for start, end in pairwise([0, *key_boundaries, len(batch)]):
        group_values = values[offsets[start] : offsets[end]].reshape(end - start, -1)
        yield tuple(key[start] for key in keys), int(
            counts[start:end].sum()
        ), group_values
