"""Audit filter interactions by counting the rows removed at each step of every possible filter order.

Only the set of filters a row fails (its bitmask) matters, so rows are first aggregated to counts per mask. A mask is
removed at step ``s`` by the orders that start with ``s - 1`` filters it passes, followed by one it fails. Orders that
share such a prefix have consecutive lexicographic ranks, and the Lehmer code of the prefix gives the first rank. Each
count is therefore added at the start of a few intervals and subtracted at their ends (a difference array), and a prefix
sum over the ranks yields the totals for all orders. No order is ever evaluated against a row or a mask.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations, product
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import (
    add_columns,
    aggregate,
    comma_join,
    literal,
    quote_identifier,
)
from barloom.functions.numbers import double
from barloom.operators.skew import broadcast_if_small
from barloom.session import materialize

_RESERVED_COLUMNS = (
    "part",
    "filter_order",
    "step",
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "shapley",
)


def first_rank_with_prefix(prefix: Sequence[int], n_filters: int) -> int:
    """Return the zero-based lexicographic rank of the first filter order that starts with ``prefix``."""
    digits = (
        current - sum(earlier < current for earlier in prefix[:step])
        for step, current in enumerate(prefix)
    )
    return sum(
        digit * factorial(n_filters - step)
        for step, digit in enumerate(digits, start=1)
    )


def iter_removal_intervals(mask: int, n_filters: int) -> Iterator[tuple[int, int, int]]:
    """Yield (step, start rank, exclusive end rank) for each interval of orders that remove ``mask`` at that step."""
    failed = [index for index in range(n_filters) if mask >> index & 1]
    passed = [index for index in range(n_filters) if index not in failed]
    for step in range(1, len(passed) + 2):
        for passed_prefix, failed_filter in product(
            permutations(passed, step - 1), failed
        ):
            start = first_rank_with_prefix((*passed_prefix, failed_filter), n_filters)
            yield step, start, start + factorial(n_filters - step)


def _create_lookup_table(
    spark: SparkSession, rows: list[tuple], *columns: str
) -> DataFrame:
    return broadcast_if_small(
        spark.createDataFrame(pa.table(list(map(list, zip(*rows))), list(columns))),
        len(rows),
    )


def audit_filter_orders(
    df: DataFrame,
    filters: Mapping[str, str],
    part: str = "''",
    losses: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and one-based ``step``, including rows with zero counts.

    ``filters`` maps a single letter to the SQL condition under which a row fails, and an order is a permutation of
    these letters. ``n`` filters produce ``n * n!`` rows per part, with the following row counts:

    - ``kept``: rows remaining after the step;
    - ``removed``: rows removed by the step;
    - ``redundant``: rows that fail the step's filter but were removed earlier;
    - ``unique_fails``: rows that fail only the step's filter;
    - one column per entry of ``losses``: rows removed by the step that match the entry's condition;
    - ``shapley``: rows removed by the step's filter, summed over all orders (``n!`` times its Shapley value).

    Null conditions are treated as false, and a null part as the empty string. Duplicate rows are counted separately.
    Expressions may reference columns of any name, but loss names must not collide with the output columns above. Empty
    input returns an empty result.
    """
    if not filters or any(len(letter) != 1 for letter in filters):
        raise ValueError("Name at least one filter, and each by a single letter")
    spark, letters, n_filters, losses = (
        df.sparkSession,
        sorted(filters),
        len(filters),
        losses or {},
    )
    if conflicts := [name for name in losses if name.lower() in _RESERVED_COLUMNS]:
        raise ValueError(f"The losses {conflicts} are named like columns of the audit")
    metrics = {"removed": "true"} | {
        f"_loss{index}": condition for index, condition in enumerate(losses.values())
    }
    mask = " + ".join(
        f"IF({filters[letter]}, {1 << index}, 0)"
        for index, letter in enumerate(letters)
    )
    flagged = df.selectExpr(
        f"coalesce(string({part}), '') AS part",
        f"{mask} AS _mask",
        *(f"{condition} AS {name}" for name, condition in metrics.items()),
    )
    mask_counts = materialize(
        aggregate(
            flagged,
            ["part", "_mask"],
            **{name: f"count_if({name})" for name in metrics},
        )
    )

    endpoints = [
        (mask, step, rank, sign)
        for mask in range(1 << n_filters)
        for step, start, end in iter_removal_intervals(mask, n_filters)
        for rank, sign in ((start, 1), (end, -1))
    ]
    signed = mask_counts.join(
        _create_lookup_table(spark, endpoints, "_mask", "step", "_rank", "_sign"),
        "_mask",
    )
    deltas = aggregate(
        signed,
        ["part", "step", "_rank"],
        **{name: f"sum(_sign * {name})" for name in metrics},
    )
    # Each part has a fixed number of rows, so one repartition by part serves all the windows below.
    grid = (
        _build_audit_grid(mask_counts, letters)
        .join(deltas, ["part", "step", "_rank"], "left")
        .repartition("part")
    )
    running_window = (
        "OVER (PARTITION BY part, step ORDER BY _rank ROWS UNBOUNDED PRECEDING)"
    )
    return add_columns(
        grid, **{name: f"coalesce(sum({name}) {running_window}, 0)" for name in metrics}
    ).selectExpr(
        "part",
        "filter_order",
        "step",
        "_n_rows - sum(removed) OVER (PARTITION BY part, _rank ORDER BY step ROWS UNBOUNDED PRECEDING) AS kept",
        "removed",
        "_failing[_filter] - removed AS redundant",
        "_failing_alone[_filter] AS unique_fails",
        *(
            f"_loss{index} AS {quote_identifier(name)}"
            for index, name in enumerate(losses)
        ),
        "sum(removed) OVER (PARTITION BY part, _filter) AS shapley",
    )


def compute_order_costs(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the total ``cost`` and an ``is_cheapest`` flag for each ``part`` and ``filter_order`` in an audit.

    All orders keep the same rows, but a filter only incurs cost for the rows that reach it. ``costs`` maps each filter
    letter to its per-row cost, which defaults to zero. Ties within a part go to the alphabetically first order.
    """
    when_clauses = (
        f"WHEN {literal(letter)} THEN {double(cost)}" for letter, cost in costs.items()
    )
    row_cost = (
        f"CASE substr(filter_order, step, 1) {' '.join(when_clauses)} ELSE 0D END"
        if costs
        else "0D"
    )
    # Sum in step order so that floating-point totals, and therefore ties, are deterministic.
    step_costs = f"sort_array(collect_list(struct(step, {row_cost} * (kept + removed) AS paid))).paid"
    totals = aggregate(
        audit,
        ["part", "filter_order"],
        cost=f"aggregate({step_costs}, 0D, (total, one) -> total + one)",
    )
    return add_columns(
        totals,
        is_cheapest="row_number() OVER (PARTITION BY part ORDER BY cost, filter_order) = 1",
    )


def _build_audit_grid(mask_counts: DataFrame, letters: Sequence[str]) -> DataFrame:
    """Build one row per part, rank and step, with the step's ``_filter`` index and the order-independent totals."""

    def sum_per_filter(condition: str) -> str:
        bits = (1 << index for index in range(len(letters)))
        return f"array({comma_join(f'sum(IF({condition.format(bit=bit)}, removed, 0))' for bit in bits)})"

    totals = aggregate(
        mask_counts,
        ["part"],
        _n_rows="sum(removed)",
        _failing=sum_per_filter("(_mask & {bit}) > 0"),
        _failing_alone=sum_per_filter("_mask = {bit}"),
    )
    orders = [
        (rank, "".join(letters[index] for index in order), order)
        for rank, order in enumerate(permutations(range(len(letters))))
    ]
    with_ranks = add_columns(totals, _rank=f"explode(sequence(0L, {len(orders) - 1}))")
    with_orders = with_ranks.join(
        _create_lookup_table(
            mask_counts.sparkSession, orders, "_rank", "filter_order", "_order"
        ),
        "_rank",
    )
    with_steps = add_columns(with_orders, step=f"explode(sequence(1, {len(letters)}))")
    return add_columns(with_steps, _filter="int(_order[step - 1])").drop("_order")
