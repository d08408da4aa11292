"""Rolling means and variances computed by pooling short blocks.

Spark recomputes a sliding aggregate from scratch on every row, so a variance over 60 rows costs 60 updates.
This module aggregates only short blocks, fetches the blocks that make up a window with ``lag``, and pools them
(Chan, Golub and LeVeque 1983). Unlike differences of running sums, this does not lose precision after a spike.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from barloom.operators.series import SeriesFrame


def add_rolling_moments(
    series: SeriesFrame, column: str, windows: Sequence[int]
) -> SeriesFrame:
    """Add ``_mean{w}`` and the population ``_variance{w}`` for each window; both are null if any value is missing."""
    block_size = 5 * math.ceil(math.sqrt(max(windows, default=1)) / 10)
    block_stats, lagged, pooled = {}, {}, {}
    for window in windows:
        # The most recent block holds the remainder. Each entry is a (block size, column prefix) pair.
        head_size = window % block_size or block_size
        blocks = [
            (head_size, f"_b{head_size}"),
            *(
                (block_size, f"_b{block_size}_{lag}")
                for lag in range(head_size, window, block_size)
            ),
        ]
        for statistic, function in {"mean": "avg", "variance": "var_pop"}.items():
            block_stats |= {
                f"_b{size}_{statistic}": series.rolling(function, column, size)
                for size, _ in blocks
            }
            for lag in range(head_size, window, block_size):
                lagged[f"_b{block_size}_{lag}_{statistic}"] = (
                    f"lag(_b{block_size}_{statistic}, {lag}) {series.over()}"
                )
        pooled[f"_mean{window}"], pooled[f"_variance{window}"] = _pooled_moments_sql(
            blocks
        )
    return (
        series.add(**block_stats)
        .add(**lagged)
        .add(**pooled)
        .drop(*block_stats, *lagged)
    )


def _pooled_moments_sql(blocks: list[tuple[int, str]]) -> tuple[str, str]:
    """Build SQL expressions for the pooled mean and variance of ``blocks``.

    Means are centred on the most recent block's mean, so the price level cancels before squaring.
    """
    length = sum(size for size, _ in blocks)
    base_mean = f"{blocks[0][1]}_mean"
    deltas = [(size, f"({name}_mean - {base_mean})") for size, name in blocks[1:]]
    shift = f"({' + '.join(['0D', *(f'{size} * {delta}' for size, delta in deltas)])}) / {length}"
    squares = [f"{size} * {name}_variance" for size, name in blocks] + [
        f"{size} * {delta} * {delta}" for size, delta in deltas
    ]
    return (
        f"{base_mean} + {shift}",
        f"abs(({' + '.join(squares)}) / {length} - ({shift}) * ({shift}))",
    )
