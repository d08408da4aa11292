"""Deduplication and row numbering that avoid shuffling a large group or table into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate, comma_join
from barloom.operators.skew import MAX_GROUP_ROWS
from barloom.session import GROUP_ROWS, checkpoint

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _top_row_per_key(df, keys, [f"{column} DESC" for column in order_by])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _top_row_per_key(df, keys, order_by)


def _top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top-ranked row for each key.

    Spark also applies the rank filter before the shuffle, so each task shuffles only one row per key.
    """
    ranked = add_columns(
        df,
        _rank=f"row_number() OVER (PARTITION BY {comma_join(keys)} ORDER BY {comma_join(order_by)})",
    )
    return ranked.filter("_rank = 1").drop("_rank")


def drop_superseded(
    df: DataFrame, existing: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop rows for which ``existing`` has a row with the same key that sorts later by ``order_by``."""
    existing_versions = existing.selectExpr(
        *keys, f"struct({comma_join(order_by)}) AS _rival"
    )
    joined = df.join(existing_versions, list(keys), "left")
    return joined.filter(f"(_rival > struct({comma_join(order_by)})) IS NOT TRUE").drop(
        "_rival"
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str, n_rows: int
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by`` to a DataFrame of ``n_rows`` rows.

    Rows are range-partitioned, then sorted and numbered within each partition. Only partition sizes are collected.
    """
    n_partitions = n_rows // (GROUP_ROWS.of(df.sparkSession) or MAX_GROUP_ROWS) + 1
    partitioned = (
        df.repartitionByRange(n_partitions, *order_by)
        if n_partitions > 1
        else df.repartition(1)
    )
    indexed, offsets = add_columns(
        partitioned.sortWithinPartitions(*order_by),
        _place="monotonically_increasing_id()",
    ), [1]
    partition_id = f"int(shiftright(_place, {_ROW_OFFSET_BITS}))"
    if n_partitions > 1:
        indexed = checkpoint(indexed)
        sizes = dict(
            aggregate(
                add_columns(indexed, _part=partition_id), ["_part"], size="count(*)"
            ).collect()
        )
        offsets = accumulate(
            (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=1
        )
    row_number = f"array({comma_join(f'{offset}L' for offset in offsets)})[{partition_id}] + _place % {1 << _ROW_OFFSET_BITS}"
    return add_columns(indexed, **{output_column: row_number}).drop("_place")
