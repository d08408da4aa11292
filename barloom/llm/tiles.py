"""Pairwise comparison within hash buckets, without materializing a row per pair.

Each bucket is split into blocks of bounded size. A *tile* compares one block with itself or with another block.
Tiles are processed in two passes. :func:`screen_candidates` uses only compact sketches to keep the members that may
have a match in the tile. :func:`verify_candidates` joins the full records of those candidates and returns per-member
results. This splits a bucket of any size into many small tasks and limits full-record comparisons to the candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from barloom.functions.columns import add_columns, aggregate, comma_join
from barloom.llm.arrays import to_struct_array, sizes_to_offsets


class Tile:
    """The members of a tile, sorted by ``side`` and ``id``. Pairs come from the cross product of ``left`` and ``right``."""

    def __init__(self, members: pa.StructArray):
        self.members = members
        sides = self["side"]
        self.left = np.flatnonzero(sides <= 0)
        self.right = np.flatnonzero(sides >= 0)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.members.field(name).to_numpy()

    def flat(self, name: str) -> np.ndarray:
        """Return the flattened values of an array column."""
        return self.members.field(name).flatten().to_numpy()

    def matrix(self, name: str) -> np.ndarray:
        """Return a column of equal-length arrays as a matrix with one row per member."""
        return self.flat(name).reshape(len(self.members), -1)

    def pairs(self) -> np.ndarray:
        """Return a mask that selects each pair once, even when both sides are the same block."""
        return self.left[:, None] < self.right


def screen_candidates(
    members: DataFrame,
    sketch_cols: Sequence[str],
    mask_fn: Callable[[Tile], np.ndarray],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one row per tile with the ``members`` that appear in a candidate pair selected by ``mask_fn``.

    The input must have ``bucket``, ``id``, ``sketch_cols``, ``keep_cols``, the member's ``block``, and the bucket's
    ``n_blocks`` and ``n_open``. Only the first ``n_open`` blocks are compared with every block; the rest are already
    known to belong to the same cluster. Output members retain ``side``, ``id`` and ``keep_cols``.
    """
    replicated_df = add_columns(
        members, other="explode(sequence(0, IF(block < n_open, n_blocks, n_open) - 1))"
    )
    assigned_df = add_columns(
        replicated_df,
        low="least(block, other)",
        high="greatest(block, other)",
        side="tinyint(sign(block - other))",
    )
    member_expr = f"struct({comma_join(['side', 'id', *keep_cols, *sketch_cols])})"
    tiles_df = aggregate(
        assigned_df,
        ["bucket", "low", "high"],
        members=f"sort_array(collect_list({member_expr}))",
    )
    output_cols = ["side", "id", *keep_cols]

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_members, offsets = batch["members"].flatten(), sizes_to_offsets(
                batch["members"].value_lengths().to_numpy()
            )
            is_candidate = np.zeros(len(all_members), bool)
            for start, end in pairwise(offsets.tolist()):
                tile = Tile(all_members[start:end])
                if (mask := mask_fn(tile)).any():
                    is_candidate[start + tile.left[mask.any(1)]] = is_candidate[
                        start + tile.right[mask.any(0)]
                    ] = True
            candidates = to_struct_array(
                **{name: all_members.field(name) for name in output_cols}
            ).filter(is_candidate)
            yield pa.record_batch(
                {
                    "members": pa.ListArray.from_arrays(
                        np.unique(sizes_to_offsets(is_candidate)[offsets]), candidates
                    )
                }
            )

    schema = StructType().add(
        "members", ArrayType(assigned_df.select(*output_cols).schema.toNullable())
    )
    return (
        tiles_df.filter("size(members) > 1")
        .select("members")
        .mapInArrow(filter_candidates, schema)
    )


def verify_candidates(
    tiles_df: DataFrame,
    items_df: DataFrame,
    verify_fn: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Join the members of screened tiles with ``items_df`` on ``id``, then apply ``verify_fn`` to each tile."""
    keyed_df = add_columns(
        tiles_df, tile_a="xxhash64(members)", tile_b="xxhash64(size(members), members)"
    )
    members = keyed_df.selectExpr("tile_a", "tile_b", "inline(members)").join(
        items_df, "id"
    )

    def verify_tile(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by([("side", "ascending"), ("id", "ascending")])
        return verify_fn(Tile(sorted_table.to_struct_array().combine_chunks()))

    return members.groupBy("tile_a", "tile_b").applyInArrow(verify_tile, schema)
