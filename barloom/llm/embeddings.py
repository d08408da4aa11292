"""Near-duplicate detection for embeddings using randomly rotated binary codes (RaBitQ; Gao and Long, 2024).

Each unit vector is randomly rotated and quantized to the signs of its coordinates, plus one correction factor: the
cosine between the vector and its own code. The dot product of a code with another vector, divided by that factor, is an
unbiased estimate of their cosine similarity with a known error bound. The other vector is quantized to four bits per
coordinate, with stochastic rounding to avoid bias. Only pairs whose upper bound reaches the threshold are recomputed
exactly, in double precision, so there are no false positives.

To avoid an all-pairs comparison, random-hyperplane locality-sensitive hashing (LSH) partitions each label's vectors
into small cells, over several repetitions. Each pair is verified once, in the first cell it shares. A label with many
vectors gets its own grid, fitted on a sample, with finer cells, more repetitions and a centre. Encoding and hashing
then use the vector's direction from that centre, and its distance from the centre is stored as a second factor. This
spreads vectors with a common direction evenly across cells and reduces their estimation error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from barloom.functions.columns import add_columns, aggregate
from barloom.llm import tiles
from barloom.llm.arrays import to_list_array
from barloom.llm.cells import GRID_TYPE, LshGrid
from barloom.llm.copies import ExactDuplicates
from barloom.llm.graph import connected_components, local_connected_components
from barloom.llm.tables import deduplicate_by_id
from barloom.operators.skew import (
    GroupSizes,
    broadcast_if_small,
    broadcast_or_salted_join,
)
from barloom.session import materialize, materialize_with_metrics

# Labels with more vectors than this get a fitted grid.
FIT_FROM = 4096
# Vectors per block when an oversized cell is split.
BLOCK_VECTORS = 1024

_MIDDLE_LEVEL = 7.5
_CODE = ("signs", "factor", "levels", "step", "radius")
_SKETCH = "signs array<bigint>, factor float, levels array<bigint>, step float, radius float, cells array<int>"
_IS_USABLE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring extreme values.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class VectorDedupConfig:
    """Similarity threshold and recall settings for near-duplicate vector search.

    A pair exactly at ``threshold`` shares no cell with probability ``miss_probability``, and is pruned by its codes
    only if the estimate is off by more than ``deviations`` standard deviations. More similar pairs are missed far less
    often. A large label's grid is fitted on about ``sample_vectors`` of its vectors, in which case the miss probability
    is an average over that sample.
    """

    threshold: float = 0.93
    miss_probability: float = 1e-4
    deviations: float = 4.0
    seed: int = 0
    sample_vectors: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )

    def estimate(self, tile: tiles.Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's estimated cosine, and its standard deviation assuming the pair is at the threshold."""
        signs = (
            np.unpackbits(tile.matrix("signs")[tile.left].view(np.uint8), 1)
            * np.float32(2)
            - 1
        )
        packed = tile.matrix("levels")[tile.right].view(np.uint8)
        n_bits = signs.shape[1]
        levels = np.hstack([packed >> 4, packed & 15]) - np.float32(_MIDDLE_LEVEL)
        factors = tile["factor"][tile.left, None]
        steps = tile["step"][tile.right]
        left_radii = tile["radius"][tile.left, None]
        right_radii = tile["radius"][tile.right]
        # By the law of cosines, the vectors' cosine is base + scale * (cosine of their directions from the centre).
        base = (1 - left_radii**2) / 2 + (1 - right_radii**2) / 2
        scale = left_radii * right_radii
        residual_threshold = np.clip((self.threshold - base) / scale, -1, 1)
        variances = (1 - factors**2) * (1 - residual_threshold**2) / (
            n_bits - 1
        ) + steps**2 / 4
        estimates = signs @ levels.T * steps / (sqrt(n_bits) * factors)
        return base + scale * estimates, scale * np.sqrt(variances) / factors

    def may_link(self, tile: tiles.Tile) -> np.ndarray:
        """Return a mask of the tile's candidate pairs, whose upper confidence bound reaches the threshold."""
        cosines, stddevs = self.estimate(tile)
        return tile.pairs() & (cosines + self.deviations * stddevs >= self.threshold)

    def link(self, tile: tiles.Tile) -> pa.Table:
        """Verify candidate pairs and return each matched vector's edge count and component root within the tile."""
        matches, ids = self.may_link(tile), tile["id"]
        for prior_cells in tile.matrix("cells").T[: tile["repetition"][0]]:
            matches &= prior_cells[tile.left, None] != prior_cells[tile.right]
        rows = matches.any(1)
        columns = matches.any(0)
        normalized = _l2_normalize(tile.matrix("embedding"))
        matches[np.ix_(rows, columns)] &= (
            normalized[tile.left[rows]] @ normalized[tile.right[columns]].T
            >= self.threshold
        )
        src, dst = (
            members[indices]
            for members, indices in zip((tile.left, tile.right), np.nonzero(matches))
        )
        counts = np.bincount(src, tile["n_copies"][dst], len(ids)) + np.bincount(
            dst, tile["n_copies"][src], len(ids)
        )
        result = {
            "id": ids,
            "root": ids[local_connected_components(len(ids), src, dst)],
            "n_links": counts.astype(np.int64),
        }
        return pa.table(result).filter(counts > 0)


class VectorEncoder:
    """Encodes vectors of one dimensionality, using the same seeded rotation and hyperplanes in every task."""

    def __init__(self, seed: int, n_dimensions: int):
        self._random = np.random.default_rng([seed, n_dimensions])
        n_bits = 64 * ceil(n_dimensions / 64)
        q, r = np.linalg.qr(self._random.standard_normal((n_bits, n_dimensions)))
        self._rotation, self._dither = (q * np.sign(np.diag(r))).T, self._random.random(
            n_bits
        )
        self._normals = np.empty(0)

    def _planes(self, grid: LshGrid) -> np.ndarray:
        """Return the grid's hyperplanes. All grids use a prefix of one sequence, so call order does not matter."""
        n_required = grid.n_repetitions * len(self._rotation) * grid.cell_bits
        if n_required > len(self._normals):
            self._normals = np.append(
                self._normals,
                self._random.standard_normal(n_required - len(self._normals)),
            )
        return self._normals[:n_required].reshape(
            grid.n_repetitions, -1, grid.cell_bits
        )

    def encode(
        self, vectors: np.ndarray, grid: LshGrid
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return the quantized code and LSH cells for each matrix row. Codes are padded to whole 64-bit words."""
        residuals = _l2_normalize(vectors) - (grid.centre or 0)
        radii = np.linalg.norm(residuals, axis=1)
        rotated = residuals / radii[:, None] @ self._rotation
        n_bits = len(self._dither)
        steps = np.abs(rotated).max(1) / _MIDDLE_LEVEL
        levels = (rotated / steps[:, None] + _MIDDLE_LEVEL + self._dither).astype(
            np.uint8
        )
        cells = np.stack(
            [
                (residuals @ planes > 0) @ (1 << np.arange(grid.cell_bits))
                for planes in self._planes(grid)
            ],
            1,
        )
        return {
            "signs": to_list_array(np.packbits(rotated > 0, 1).view(np.int64)),
            "factor": (np.abs(rotated).sum(1) / sqrt(n_bits)).astype(np.float32),
            "levels": to_list_array(
                (levels[:, : n_bits // 2] << 4 | levels[:, n_bits // 2 :]).view(
                    np.int64
                )
            ),
            "step": steps.astype(np.float32),
            "radius": radii.astype(np.float32),
            "cells": to_list_array(cells.astype(np.int32)),
        }


def _with_grids(vectors: DataFrame, config: VectorDedupConfig) -> DataFrame:
    """Add the ``grid`` fitted for each vector's ``space``, or null for small labels."""
    large_labels, n_large_labels = materialize_with_metrics(
        aggregate(
            vectors.dropna(subset="label"), ["label"], n_vectors="count(*)"
        ).where(f"n_vectors > {FIT_FROM}"),
        "count(*)",
    )
    grid_type = from_arrow_type(GRID_TYPE).simpleString()
    if not n_large_labels:
        return add_columns(vectors, grid=f"CAST(NULL AS {grid_type})")

    def fit_grid(table: pa.Table) -> pa.Table:
        embeddings = (
            pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)
        )
        sample = np.unique(_l2_normalize(embeddings), axis=0)
        n_distinct = len(sample) * max(
            table["n_vectors"][0].as_py() / config.sample_vectors, 1
        )
        grid = LshGrid.fit(
            sample, n_distinct, config.threshold, config.miss_probability
        )
        return pa.table(
            {"space": table["space"][:1], "grid": pa.array([vars(grid)], GRID_TYPE)}
        )

    with_counts = broadcast_or_salted_join(
        vectors, large_labels, n_large_labels, ["label"], ["id"]
    )
    samples = with_counts.where(
        f"IF(pmod(xxhash64(id), n_vectors) < {config.sample_vectors}, embedding IS NOT NULL, false)"
    )
    grids, n_centre_values = materialize_with_metrics(
        samples.groupBy("space").applyInArrow(
            fit_grid, f"space bigint, grid {grid_type}"
        ),
        "coalesce(sum(size(grid.centre)), 0)",
    )
    return broadcast_or_salted_join(
        vectors, grids, n_centre_values, ["space"], ["id"], "left"
    )


def _compute_sketches(vectors: DataFrame, config: VectorDedupConfig) -> DataFrame:
    """Compute codes and LSH cells. Vectors are only compared within a ``space``: the same label and dimensionality."""
    validated = add_columns(
        vectors,
        embedding=f"IF({_IS_USABLE}, embedding, NULL)",
        space="xxhash64(label, size(embedding))",
    )
    fingerprint = "nvl2(embedding, array(xxhash64(label, embedding), xxhash64(embedding, label)), NULL)"
    fingerprinted = add_columns(
        _with_grids(validated, config), fingerprint=fingerprint
    ).drop("label")
    coarse_grid = LshGrid.coarse(config.threshold, config.miss_probability)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_encoder = cache(partial(VectorEncoder, config.seed))
        for batch in batches:
            sizes = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
            spaces = pc.if_else(batch["grid"].is_valid(), batch["space"], 0).to_numpy()
            for size, space in set(zip(sizes.tolist(), spaces.tolist())):
                rows = batch.filter((sizes == size) & (spaces == space))
                # Invalid vectors have no fingerprint, so the placeholder's code is never read.
                values = (
                    rows["embedding"].flatten().to_numpy()
                    if size
                    else np.ones(len(rows))
                )
                grid = (
                    LshGrid(**rows["grid"][0].as_py())
                    if size and space
                    else coarse_grid
                )
                keys = {name: rows[name] for name in ("id", "fingerprint", "space")}
                yield pa.record_batch(
                    keys
                    | get_encoder(size or 1).encode(values.reshape(len(rows), -1), grid)
                )

    return fingerprinted.mapInArrow(
        encode_batches, f"id bigint, fingerprint array<bigint>, space bigint, {_SKETCH}"
    )


def _find_duplicate_edges(
    vectors: DataFrame, originals: DataFrame, config: VectorDedupConfig
) -> DataFrame:
    cell_members = originals.selectExpr(
        "id", "space", *_CODE, "posexplode(cells) AS (repetition, cell)"
    )
    cell_sizes = GroupSizes.measure(
        cell_members, ["space", "repetition", "cell"], BLOCK_VECTORS
    )
    blocks = add_columns(
        cell_sizes.salt(cell_members, ["id"]),
        bucket="struct(space, repetition, cell)",
        block="_salt",
        n_blocks="_salts",
        n_open="_salts",
    )
    candidates, n_members = materialize_with_metrics(
        tiles.screen_candidates(blocks, _CODE, config.may_link, ["repetition"]),
        "coalesce(sum(size(members)), 0)",
    )
    candidate_ids = candidates.selectExpr("explode(members.id) AS id").distinct()
    embeddings = vectors.select("id", "embedding").join(
        broadcast_if_small(candidate_ids, n_members), "id", "left_semi"
    )
    items = embeddings.join(originals.select("id", "n_copies", "cells", *_CODE), "id")
    return materialize(
        tiles.verify_candidates(
            candidates, items, config.link, "id bigint, root bigint, n_links bigint"
        )
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, config: VectorDedupConfig = VectorDedupConfig()
) -> DataFrame:
    """Cluster vectors that share a label and whose cosine similarity reaches the threshold.

    Expects ``vec_id``, ``embedding`` and ``label`` columns and ignores any others. Returns one row per ``vec_id`` with
    ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    A vector never matches if it has no label, is null, empty or zero, or contains a null or non-finite value. Vectors
    of different lengths never match each other. Rows with a null id are dropped. Rows that share an id are
    deduplicated, keeping the last when ordered by label and embedding. Empty input returns an empty result.
    """
    typed = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS embedding", "label"
    )
    vectors = deduplicate_by_id(typed, "id", "label", "embedding")
    exact_duplicates = ExactDuplicates.find(_compute_sketches(vectors, config))
    edges = _find_duplicate_edges(vectors, exact_duplicates.originals, config)
    components = connected_components(
        edges.where("id != root").select("id", "root").distinct()
    )
    return exact_duplicates.inherit(
        aggregate(edges, ["id"], n_links="sum(n_links)").join(components, "id")
    ).selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) + n_copies - 1 AS n_links",
        "component AS component_id",
        "id = component AS kept",
    )
