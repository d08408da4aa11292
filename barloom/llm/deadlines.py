"""Distributed earliest-deadline-first (EDF) scheduling of blocks that each take one slot.

Slots are partitioned into ranges that are scheduled in parallel, with the same result as a single sequential pass. A
block whose release and deadline fall within one range is assigned to that range. The other blocks cross a range
boundary and compete for the remaining capacity. They are sorted by deadline and split into bands. Earlier bands always
have priority, so counts alone determine how much of each range's capacity a band is allocated. Each band then assigns
its own blocks to that capacity.

No task holds more than a few ranges' worth of blocks, regardless of the number of streams. The only sequential pass is
over the counts per range and band.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import batched, chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate
from barloom.operators.ranking import add_global_row_number
from barloom.session import materialize, materialize_with_metrics

# Slots per range, and blocks per band. Does not affect the resulting schedule.
RANGE_SLOTS = 50_000
# Above this block count, ranges are widened to keep ranges * bands below the number of slots per range.
_WIDEN_FROM = 10_000_000
# Approximate maximum number of candidate blocks a task evaluates per slot of its range.
_CROWD = 4
_BATCH_ROWS = 10_000
_GRANT = ["_band", "_range", "_count"]


def earliest_deadline_first(
    releases: Sequence[int], deadlines: Sequence[int], start: int = 0
) -> list[int]:
    """Return each block's slot, assigning every slot from ``start`` to the released block with the earliest deadline.

    Ties are broken by input order. A slot stays empty if no released block is waiting.
    """
    pending = sorted(range(len(releases)), key=releases.__getitem__, reverse=True)
    slots = [0] * len(releases)
    ready = []
    slot = start
    while pending or ready:
        if not ready:
            slot = max(slot, releases[pending[-1]])
        while pending and releases[pending[-1]] <= slot:
            block = pending.pop()
            heappush(ready, (deadlines[block], block))
        slots[heappop(ready)[1]] = slot
        slot += 1
    return slots


def _assign_slots_in_ranges(
    blocks: DataFrame, width: int, *group_cols: str
) -> DataFrame:
    """Add a ``slot`` column by scheduling each group of ``_range`` and ``group_cols`` independently."""

    def schedule_group(table: pa.Table) -> pa.Table:
        table, start = table.sort_by("_stream"), table["_range"][0].as_py() * width
        slots = earliest_deadline_first(
            table["release"].to_pylist(), table["deadline"].to_pylist(), start
        )
        return table.append_column("slot", pa.array(slots, pa.int64()))

    schema = add_columns(blocks, slot="bigint(0)").schema.toNullable()
    return blocks.groupBy("_range", *group_cols).applyInArrow(schedule_group, schema)


def _defer_overflow_blocks(
    released: DataFrame, width: int, max_mid_range_blocks: int
) -> DataFrame:
    """Move blocks to the next ``_range`` if others released in the same range take every slot they could use.

    Blocks released at the start of a range can take any slot, so only its capacity limits them. Each range has at most
    ``max_mid_range_blocks`` other blocks. A block that overflows within a subset of these also overflows in the full
    set, so oversubscribed ranges are pruned in hash buckets.
    """
    resolved, candidates = (released.filter(f"release % {width} {op} 0") for op in "=>")
    n_buckets = ceil(max_mid_range_blocks / width)
    while True:
        n_buckets = max(ceil(n_buckets / _CROWD), 1)
        bucketed = add_columns(
            candidates,
            _piece=f"pmod(xxhash64(_stream, _block, {n_buckets}), {n_buckets})",
        )
        scheduled = add_columns(
            _assign_slots_in_ranges(bucketed, width, "_piece"),
            _lost=f"slot DIV {width} > _range",
        )
        reassigned = add_columns(scheduled, _range="_range + int(_lost)")
        if n_buckets == 1:
            return resolved.union(reassigned.select(*released.columns))
        reassigned = materialize(reassigned)
        resolved = resolved.union(reassigned.filter("_lost").select(*released.columns))
        candidates = reassigned.filter("NOT _lost").select(*released.columns)


def _allocate_range_capacity(
    counts: Iterable[dict], width: int
) -> Iterator[tuple[int, int, int]]:
    """Allocate each range's capacity to the earliest bands with waiting blocks. Yield (band, range, slot count).

    ``counts`` must be sorted by ``_range``. Each range lists the number of blocks per ``_band`` that start waiting
    there, then a row with a null band that holds its remaining capacity. That row is omitted if all slots are free.
    """
    band_heap, waiting, next_range = [], Counter(), 0

    def allocate(capacity: int, range_index: int) -> Iterator[tuple[int, int, int]]:
        while band_heap and capacity:
            n_allocated = min(capacity, waiting[band_heap[0]])
            yield band_heap[0], range_index, n_allocated
            capacity -= n_allocated
            waiting[band_heap[0]] -= n_allocated
            if not waiting[band_heap[0]]:
                del waiting[heappop(band_heap)]

    for row in chain(counts, [None]):
        while band_heap and (row is None or next_range < row["_range"]):
            yield from allocate(width, next_range)
            next_range += 1
        if row is None:
            return
        next_range = row["_range"]
        if row["_band"] is None:
            yield from allocate(row["_count"], next_range)
            next_range += 1
        else:
            if row["_band"] not in waiting:
                heappush(band_heap, row["_band"])
            waiting[row["_band"]] += row["_count"]


def _assign_waiting_blocks_to_ranges(
    waiting: DataFrame, n_waiting: int, capacities: DataFrame, width: int
) -> DataFrame:
    """Update each block's ``_range`` from the range where it starts waiting to the range where it is scheduled."""
    numbered = add_global_row_number(
        waiting, ["deadline", "_stream"], "_turn", n_waiting
    )
    banded = add_columns(numbered, _band=f"(_turn - 1) DIV {width}")

    def allocate_capacity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        allocation_rows = _allocate_range_capacity(
            chain.from_iterable(batch.to_pylist() for batch in batches), width
        )
        for rows in batched(allocation_rows, _BATCH_ROWS):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)], _GRANT
            )

    def assign_ranges(blocks: pa.Table, band_allocations: pa.Table) -> pa.Table:
        slot_ranges = np.sort(
            np.repeat(
                band_allocations["_range"].to_numpy(),
                band_allocations["_count"].to_numpy(),
            )
        )
        earliest_slots = np.searchsorted(slot_ranges, blocks["_range"].to_numpy())
        slots = earliest_deadline_first(
            earliest_slots.tolist(), blocks["_turn"].to_pylist()
        )
        return blocks.drop_columns(["_turn", "_band", "_range"]).append_column(
            "_range", pa.array(slot_ranges[slots])
        )

    counts = aggregate(banded, ["_range", "_band"], _count="count(*)").unionByName(
        capacities, allowMissingColumns=True
    )
    sorted_counts = counts.repartition(1).sortWithinPartitions(
        ["_range", "_band"], ascending=[True, False]
    )
    allocations = sorted_counts.mapInArrow(
        allocate_capacity, ", ".join(f"{name} bigint" for name in _GRANT)
    )
    return (
        banded.groupBy("_band")
        .cogroup(allocations.groupBy("_band"))
        .applyInArrow(assign_ranges, waiting.schema.toNullable())
    )


def assign_slots(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Add a ``slot`` column to ``n_blocks`` rows with ``_stream``, ``_block``, ``release`` and ``deadline`` columns.

    Ties are broken by ``_stream``. All deadlines must be feasible. The input is scanned several times.
    """
    width = RANGE_SLOTS * max(ceil((n_blocks / _WIDEN_FROM) ** (2 / 3)), 1)
    released = add_columns(blocks, _range=f"release DIV {width}")
    crosses_range = f"deadline > (release DIV {width} + 1) * {width}"
    range_stats = aggregate(
        released,
        ["_range"],
        _count=f"{width} - count_if(NOT {crosses_range})",
        _midway=f"count_if(release % {width} > 0)",
    )
    range_stats, max_mid_range_blocks = materialize_with_metrics(
        range_stats, "coalesce(max(_midway), 0)"
    )
    waiting = _defer_overflow_blocks(released, width, max_mid_range_blocks).filter(
        crosses_range
    )
    capacities = range_stats.filter(f"_count < {width}").drop("_midway")
    assigned = _assign_waiting_blocks_to_ranges(
        *materialize_with_metrics(waiting, "count(*)"), capacities, width
    )
    return _assign_slots_in_ranges(
        released.filter(f"NOT {crosses_range}").unionByName(assigned), width
    )
