"""K-nearest-neighbour regression per key. The stored model consists of its training examples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from io import BytesIO

import numpy as np
from pyspark.sql import DataFrame

from barloom.features.steps import validate_counts
from barloom.models.regressor import NEIGHBOURS, Regressor, fit_in_shards

PART_ROWS = 65_536
# Number of query rows and training examples per block of the pairwise distance computation.
_QUERY_BLOCK, _EXAMPLE_BLOCK = 64, 2048


@dataclass(frozen=True)
class NearestNeighbours(Regressor):
    """Predicts the mean target of the ``n_neighbors`` nearest examples (Euclidean), or of all if there are fewer."""

    n_neighbors: int = 5
    form = NEIGHBOURS

    def __post_init__(self) -> None:
        validate_counts([self.n_neighbors], "n_neighbors")

    def fit(self, examples: DataFrame, keys: Sequence[str]) -> DataFrame:
        n_neighbors = self.n_neighbors

        def serialize_shard(inputs: np.ndarray, targets: np.ndarray) -> bytes:
            np.savez(
                buffer := BytesIO(),
                n_neighbors=n_neighbors,
                examples=np.column_stack([inputs, targets]),
            )
            return buffer.getvalue()

        return fit_in_shards(examples, keys, PART_ROWS, serialize_shard)


def mean_of_nearest(parts: Sequence[bytes], inputs: np.ndarray) -> np.ndarray:
    """Return the mean target of each row's k nearest neighbours.

    The search is exact but prunes most examples (Friedman, Baskett and Shustek 1975). Examples are sorted along the
    feature with the widest range. A small window around each query gives an upper bound on the distance to its k-th
    neighbour, and examples beyond that radius on the sort axis alone are skipped. Ties are broken by example values.
    """
    shards = [np.load(BytesIO(part)) for part in parts]
    examples = np.concatenate([shard["examples"] for shard in shards])
    axis = np.ptp(examples[:, :-1], axis=0).argmax()
    k = min(int(shards[0]["n_neighbors"]), len(examples))
    examples = examples[np.lexsort([*examples.T, examples[:, axis]])]
    points = examples[:, :-1]
    coords = np.ascontiguousarray(examples[:, axis])
    means = np.empty(len(inputs))
    window_size = min(4 * k, len(points))
    for batch in np.array_split(
        np.argsort(inputs[:, axis]), -(-len(inputs) // _QUERY_BLOCK)
    ):
        queries = inputs[batch, None]
        centres = inputs[batch, axis]
        starts = np.clip(
            np.searchsorted(coords, centres) - window_size // 2,
            0,
            len(points) - window_size,
        )
        radii = np.sort(
            np.linalg.norm(
                points[starts[:, None] + np.arange(window_size)] - queries, axis=2
            )
        )[:, k - 1]
        radii *= 1 + 1e-9
        lo = np.searchsorted(coords, (centres - radii).min())
        hi = np.searchsorted(coords, (centres + radii).max(), "right")
        distances = targets = np.empty((len(batch), 0))
        for block in np.array_split(examples[lo:hi], -(-(hi - lo) // _EXAMPLE_BLOCK)):
            distances = np.hstack(
                [distances, np.square(block[:, :-1] - queries).sum(axis=2)]
            )
            targets = np.hstack(
                [targets, np.broadcast_to(block[:, -1], (len(batch), len(block)))]
            )
            nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
            distances, targets = (
                np.take_along_axis(values, nearest, axis=1)
                for values in (distances, targets)
            )
        means[batch] = targets.mean(axis=1)
    return means
