"""Exponential smoothing with built-in window functions.

A window cannot read its own previous output, but the recurrence ``y[n] = d * y[n-1] + u[n]`` unrolls to
``y[n] = d**n * sum(u[i] / d**i for i <= n)``, which is a running sum. To avoid overflow, the powers restart
in blocks within which they span 1e-200 to 1e200, and each block adds the carry from the previous block.
Inputs older than one block have a weight below 1e-400, which underflows to zero in double precision, so nothing
that the iterative recurrence can represent is lost. For the same reason, one block of overlap makes a segment
of a long series independent of all earlier rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from barloom.functions.columns import comma_join
from barloom.functions.numbers import double
from barloom.operators.series import SeriesFrame

_BLOCK_DECADES = 400
_MAX_SEPARATE_SUMS = 16


def memory(decay: float) -> int:
    """Return the number of steps after which an input's weight underflows to zero in double precision."""
    return math.ceil(-_BLOCK_DECADES / math.log10(decay)) if decay > 0 else 0


@dataclass(frozen=True)
class DecayedSum:
    """The recurrence ``y = decay * y + impulse``, starting from 0.

    ``clock`` is the name of a step counter column. Rows where the counter does not advance must have a null
    impulse, and get a null result.
    """

    impulse: str
    decay: float
    clock: str


def add_decayed_sums(series: SeriesFrame, /, **sums: DecayedSum) -> SeriesFrame:
    """Add one column per recurrence. The caller must have declared a lookback of the largest :func:`memory`."""
    input_exprs = {}
    sum_exprs = {}
    carry_exprs = {}
    result_exprs = {}
    running_frame = "ROWS UNBOUNDED PRECEDING"
    for name, term in sums.items():
        if term.decay == 0:
            result_exprs[name] = term.impulse
            continue
        block_size = memory(term.decay)
        offset, block_col, scaled_col = (
            f"{term.clock} % {block_size}",
            f"{name}_block",
            f"{name}_scaled",
        )
        scale = f"pow({double(term.decay)}, {offset} - {double(block_size / 2)})"
        input_exprs[block_col] = f"int({term.clock} DIV {block_size})"
        input_exprs |= {
            f"{name}_scale": scale,
            scaled_col: f"({term.impulse}) / {scale}",
        }

        # With few blocks, use one running sum per block. Otherwise partition one sum by block, which costs two sorts.
        if (n_blocks := series.layout.longest // block_size + 1) <= _MAX_SEPARATE_SUMS:
            block_sums = (
                f"sum(IF({block_col} = {n}, {scaled_col}, NULL)) {series.over(running_frame)}"
                for n in range(n_blocks)
            )
            sum_exprs[f"{name}_sums"] = f"array({comma_join(block_sums)})"
            block_sum = f"get({name}_sums, {block_col})"
            carry = f"get({name}_sums, {block_col} - 1)"
        else:
            block_sum, carry = f"{name}_sum", f"{name}_left"
            sum_exprs[block_sum] = (
                f"sum({scaled_col}) {series.over(running_frame, within=[f'{term.clock} DIV {block_size}'])}"
            )
            preceding_window = series.over(
                "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            )
            carry_exprs[carry] = (
                f"last(IF({offset} = {block_size - 1}, {block_sum}, NULL), true) {preceding_window}"
            )

        half_decay = double(term.decay ** (block_size / 2))
        total = f"{block_sum} * {name}_scale + (coalesce({carry}, 0D) * {half_decay}) * ({half_decay} * {name}_scale)"
        result_exprs[name] = f"IF({scaled_col} IS NULL, NULL, {total})"
    return (
        series.add(**input_exprs)
        .add(**sum_exprs)
        .add(**carry_exprs)
        .add(**result_exprs)
        .drop(*input_exprs, *sum_exprs, *carry_exprs)
    )


def span_decay(span: int) -> float:
    """Return the decay of an EMA with the same center of mass as a simple moving average over ``span`` rows."""
    return 1 - 2 / (span + 1)


def exponential_average(value: str, span: int, clock: str) -> DecayedSum:
    """Build an exponential moving average seeded with its first input, with smoothing factor ``2 / (span + 1)``."""
    return DecayedSum(
        f"IF({clock} = 1, 1D, {double(2 / (span + 1))}) * {value}",
        span_decay(span),
        clock,
    )
