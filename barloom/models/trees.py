"""In-memory regression trees: the split criterion, growing small subtrees, and traversing stored trees.

The criterion is implemented once, using operators common to NumPy arrays and Spark columns. It relies only on integer
sums, which are order-independent. A node therefore gets a bit-identical split whether its samples are in a single task
or Spark aggregates their histograms.

Node IDs are assigned so that independently grown subtrees can be merged: the root is 0, a left child is its parent's ID
plus one, and the right child follows the full ID range that the left subtree's samples could need.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

ArrayOrColumn = np.ndarray | Column

# Within a node, targets are quantized to this many integer steps between their minimum and maximum.
TARGET_STEPS = 1 << 24
NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int64(),
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "left_node": pa.int64(),
        "right_node": pa.int64(),
        "leaf_value": pa.float64(),
    }
)

# Modulus and multiplier of the minimal standard random number generator (Park, Miller and Stockmeyer 1993).
_PRIME, _MULTIPLIER = 2**31 - 1, 48271
_NODE_BITS = 42
# Splits with at least this fraction of a node's maximum gain are checked against the bin edges first.
_CANDIDATE_GAIN_RATIO = 0.9


@dataclass(frozen=True, kw_only=True)
class SplitRule:
    """Split criterion that minimizes squared error over ``max_bins`` equal-width bins per feature.

    Bins span the range of the node's own samples, so they get finer with depth and trees can reach pure leaves.
    """

    random_state: int = 0
    max_depth: int | None = None
    min_samples_leaf: int = 1
    max_bins: int = 256

    def bin_position(
        self, value: ArrayOrColumn, min_value: ArrayOrColumn, span: ArrayOrColumn
    ) -> ArrayOrColumn:
        """Return a value's fractional bin position. Its floor is the bin index."""
        return (value - min_value) / span * (self.max_bins - 0.5)

    @staticmethod
    def target_position(
        target: ArrayOrColumn, low: ArrayOrColumn, span: ArrayOrColumn
    ) -> ArrayOrColumn:
        """Scale a target to quantization steps. Target sums add up this value, rounded and times the sample weight."""
        return (target - low) / span * TARGET_STEPS

    @staticmethod
    def mean_target(
        low: ArrayOrColumn,
        high: ArrayOrColumn,
        target_sum: ArrayOrColumn,
        weight: ArrayOrColumn,
    ) -> ArrayOrColumn:
        return low + (high - low) * (target_sum / weight / TARGET_STEPS)

    @staticmethod
    def gain(
        left_sum: ArrayOrColumn,
        left_weight: ArrayOrColumn,
        target_sum: ArrayOrColumn,
        weight: ArrayOrColumn,
    ) -> ArrayOrColumn:
        """Return a split's reduction in squared error, up to a constant factor per node."""
        scaled_diff = left_sum * weight - left_weight * target_sum
        return scaled_diff * scaled_diff / (left_weight * (weight - left_weight))

    def tie_rank(
        self, tree: ArrayOrColumn, node: ArrayOrColumn, feature: ArrayOrColumn
    ) -> ArrayOrColumn:
        """Return a pseudo-random tie-breaker. Among features with equal gain, the highest rank is chosen."""
        state = node % _PRIME
        for term in (self.random_state % _PRIME, tree, feature):
            state = (state + term + 1) * _MULTIPLIER % _PRIME
        return state * state % _PRIME


def grow_trees(
    rule: SplitRule,
    inputs: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    tree_ids: np.ndarray,
    root_id: int,
    depth: int,
) -> pa.Table:
    """Grow the subtree at ``root_id`` in several trees, level by level. ``sample_weights[t]`` are tree ``t``'s weights.

    A sample is a training example drawn for one tree. ``order[f]`` keeps the current level's samples sorted by node and
    then by feature ``f``, so a cumulative sum along it includes the cumulative histogram totals at every bin edge.
    """
    n_rows, n_features = inputs.shape
    node, row = np.nonzero(sample_weights)
    weight = sample_weights[node, row].astype(float)
    target = targets[row]
    values = np.ascontiguousarray(inputs[row].T)
    order = np.argsort(
        np.ascontiguousarray(inputs.argsort(axis=0).argsort(axis=0)[row].T)
        + node * n_rows,
        axis=1,
    )
    node_ids = np.full(len(tree_ids), root_id)
    levels = []
    # Pack the weighted target (real) and the weight (imaginary) into one complex number to sum both in one pass.
    stats = weight * 1j
    side = np.zeros(len(row), np.int8)

    while len(tree_ids):
        sizes, samples = np.bincount(node), order[0]
        starts = np.cumsum(sizes) - sizes
        low = np.minimum.reduceat(target[samples], starts)
        high = np.maximum.reduceat(target[samples], starts)
        quantized = np.rint(
            rule.target_position(
                target[samples], low[node], _nonzero_range(low, high)[node]
            )
        )
        stats.real[samples] = weight[samples] * quantized
        total = np.add.reduceat(stats[samples], starts)
        left = stats.take(order)
        left[:, starts[1:]] -= total[:-1]
        np.cumsum(left, axis=1, out=left)
        with np.errstate(invalid="ignore"):
            gain = rule.gain(left.real, left.imag, total.real[node], total.imag[node])
        n_left = np.arange(len(node)) - starts[node] + 1
        gain[:, np.minimum(n_left, sizes[node] - n_left) < rule.min_samples_leaf] = 0

        feature, split_pos = _find_best_splits(
            rule,
            gain,
            _TreeLevel(values, order, node, starts, sizes, tree_ids, node_ids),
        )
        is_split = (gain[feature, split_pos] > 0) & (
            depth + len(levels) != rule.max_depth
        )
        below, above = (
            values[feature, order[feature, pos]]
            for pos in (split_pos, split_pos + is_split)
        )
        threshold = np.where((below + above) / 2 < above, (below + above) / 2, below)
        children = node_ids + 1, node_ids + 2 * n_left[split_pos]
        mean = np.minimum(rule.mean_target(low, high, total.real, total.imag), high)
        levels.append(
            (is_split, tree_ids, node_ids, feature, threshold, *children, mean)
        )

        # The next level lists all left children before all right children, so two filters preserve the sort order.
        side[samples] = (
            np.where(values[feature[node], samples] <= threshold[node], -1, 1)
            * is_split[node]
        )
        sides, rank = side.take(order).ravel(), np.cumsum(is_split) - 1
        order = np.hstack(
            [
                order.compress(sides == direction).reshape(n_features, -1)
                for direction in (-1, 1)
            ]
        )
        node = np.concatenate(
            [
                rank[node[side[samples] < 0]],
                rank[node[side[samples] > 0]] + is_split.sum(),
            ]
        )
        tree_ids = np.tile(tree_ids[is_split], 2)
        node_ids = np.concatenate([child[is_split] for child in children])

    is_split, *columns = map(np.concatenate, zip(*levels))
    masks = None, None, ~is_split, ~is_split, ~is_split, ~is_split, is_split
    return pa.table(
        [pa.array(column, mask=mask) for column, mask in zip(columns, masks)],
        schema=NODE_SCHEMA,
    )


@dataclass(frozen=True)
class _TreeLevel:
    """State of one tree level: the sample ``order``, the ``node`` index at each position, and per-node metadata."""

    values: np.ndarray
    order: np.ndarray
    node: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    tree: np.ndarray
    number: np.ndarray

    def at_bin_edges(self, rule: SplitRule, candidates: np.ndarray) -> np.ndarray:
        """Return the candidate splits, given as indices into the flattened ``order``, that fall on a bin edge."""
        feature = candidates // len(self.node)
        node = self.node[candidates - feature * len(self.node)]
        first = feature * len(self.node) + self.starts[node]
        offset = feature * self.values.shape[1]
        positions = first, first + self.sizes[node] - 1, candidates, candidates + 1
        min_value, max_value, *adjacent_values = (
            self.values.take(offset + self.order.take(pos)) for pos in positions
        )
        span = _nonzero_range(min_value, max_value)
        left_bin, right_bin = (
            np.floor(rule.bin_position(value, min_value, span))
            for value in adjacent_values
        )
        return candidates[left_bin != right_bin]


def _find_best_splits(
    rule: SplitRule, gain: np.ndarray, level: _TreeLevel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and position of each node's best split on a bin edge, or a position with no gain if none exists.

    Binning every sample would cost more than computing every split's gain. Only the splits near a node's maximum gain
    are binned at first; the rest are binned only if none of those falls on a bin edge.
    """
    node, n_nodes = level.node, len(level.starts)
    max_gain = np.maximum.reduceat(gain.max(axis=0), level.starts)
    needs_split = max_gain > 0
    candidates = level.at_bin_edges(
        rule,
        np.flatnonzero(
            gain
            >= np.where(needs_split, _CANDIDATE_GAIN_RATIO * max_gain, np.inf)[node]
        ),
    )
    needs_split[node[candidates % len(node)]] = False
    if len(positions := np.flatnonzero(needs_split[node])):
        feature, column = np.nonzero(gain[:, positions] > 0)
        candidates = np.append(
            candidates,
            level.at_bin_edges(rule, feature * len(node) + positions[column]),
        )

    def keep_max_per_node(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        np.maximum.at(
            max_score := np.zeros(n_nodes, score.dtype), candidate_nodes, score
        )
        max_idx = np.flatnonzero(score == max_score[candidate_nodes])
        return candidates[max_idx], candidate_nodes[max_idx]

    candidate_nodes = node[candidates % len(node)]
    candidates, candidate_nodes = keep_max_per_node(gain.take(candidates))
    candidates, candidate_nodes = keep_max_per_node(
        rule.tie_rank(
            level.tree[candidate_nodes],
            level.number[candidate_nodes],
            candidates // len(node),
        )
    )
    np.minimum.at(
        best := gain.size - len(node) + level.starts + level.sizes - 1,
        candidate_nodes,
        candidates,
    )
    return np.divmod(best, len(node))


def _nonzero_range(min_value: np.ndarray, max_value: np.ndarray) -> np.ndarray:
    return np.where(max_value > min_value, max_value - min_value, 1)


def pack_nodes(nodes: pa.Table) -> bytes:
    """Serialize nodes to a compressed Arrow stream, which Spark transfers much faster than an array of structs."""
    sorted_nodes = (
        nodes.select(NODE_SCHEMA.names)
        .cast(NODE_SCHEMA)
        .sort_by([("tree", "ascending"), ("node", "ascending")])
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, NODE_SCHEMA, options=options) as stream:
        stream.write_table(sorted_nodes.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack_nodes(parts: Sequence[bytes]) -> pa.StructArray:
    return pa.concat_arrays(
        [
            batch.to_struct_array()
            for part in parts
            for batch in pa.ipc.open_stream(part)
        ]
    )


def walk_packed(parts: Sequence[bytes], inputs: np.ndarray) -> np.ndarray:
    nodes = unpack_nodes(parts)
    return predict_forest(
        nodes, nodes.field("feature").fill_null(-1).to_numpy(), inputs
    )


def predict_forest(
    nodes: pa.StructArray, feature_idx: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Return each row's mean leaf value, traversing all trees at once. ``feature_idx`` is each node's input column."""

    def get_column(name: str) -> np.ndarray:
        return nodes.field(name).fill_null(0).to_numpy()

    is_internal = nodes.field("leaf_value").is_null().to_numpy(zero_copy_only=False)
    threshold = get_column("threshold")
    tree_offset = np.unique(get_column("tree"), return_inverse=True)[1] << _NODE_BITS
    node_ids = get_column("node")
    order = np.argsort(tree_offset + node_ids)
    sorted_ids = (tree_offset + node_ids)[order]
    left, right = (
        order[np.searchsorted(sorted_ids, tree_offset + get_column(side))]
        for side in ("left_node", "right_node")
    )

    current = np.tile(order[node_ids[order] == 0], (len(inputs), 1))
    row, tree = np.nonzero(is_internal[current])
    while len(row):
        node = current[row, tree]
        current[row, tree] = node = np.where(
            inputs[row, feature_idx[node]] <= threshold[node], left[node], right[node]
        )
        row = row[is_internal[node]]
        tree = tree[is_internal[node]]
    leaves = get_column("leaf_value")[current]
    return np.clip(leaves.mean(axis=1), leaves.min(axis=1), leaves.max(axis=1))
