"""Parameter tuning for random-hyperplane LSH, which partitions unit vectors into cells (hash buckets).

Real embeddings often share a common direction. Hyperplanes through the origin then leave most vectors on one side, and
nearly all pairs collide in some cell. Hyperplanes through the mean give balanced cells, but also separate similar pairs
more often, which requires more repetitions. A sample is therefore used to choose a centre between the origin and the
mean, and the number of hyperplanes per cell.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MIN_CELL_BITS, MAX_CELL_BITS = 4, 30
# Shuffling a code to one more cell costs about as much as estimating the similarity of this many pairs.
PAIRS_PER_COPY = 512
GRID_TYPE = pa.struct(
    {
        "cell_bits": pa.int32(),
        "n_repetitions": pa.int32(),
        "centre": pa.list_(pa.float64()),
    }
)

_CENTRE_MEAN_FRACTIONS = (0, 0.5, 0.7, 0.8, 0.9, 1)
_REPETITION_RANGE = range(1 << 16)


def _collision_probability(cosines: np.ndarray) -> np.ndarray:
    """Return the probability that two vectors fall on the same side of a random hyperplane (Charikar, 2002)."""
    return 1 - np.arccos(np.clip(cosines, -1, 1)) / np.pi


def _required_repetitions(
    radii: np.ndarray, cell_bits: int, threshold: float, miss_probability: float
) -> int:
    """Return the fewest repetitions that keep the mean miss rate at ``threshold`` within ``miss_probability``.

    ``radii`` are the vectors' distances from the centre. Each neighbour is assumed to be at the same distance; one
    that is further out is missed less often.
    """
    miss_rates = 1 - _collision_probability(1 - (1 - threshold) / radii**2) ** cell_bits
    return bisect_left(
        _REPETITION_RANGE,
        True,
        key=lambda n: np.mean(miss_rates**n) <= miss_probability,
    )


@dataclass(frozen=True)
class LshGrid:
    """``n_repetitions`` independent hash tables, each of ``cell_bits`` hyperplanes through ``centre`` or the origin."""

    cell_bits: int
    n_repetitions: int
    centre: list[float] | None = None

    @classmethod
    def coarse(cls, threshold: float, miss_probability: float) -> LshGrid:
        """Return the default grid for inputs too small to be worth fitting."""
        return cls(
            MIN_CELL_BITS,
            _required_repetitions(
                np.ones(1), MIN_CELL_BITS, threshold, miss_probability
            ),
        )

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_vectors: float,
        threshold: float,
        miss_probability: float,
    ) -> LshGrid:
        """Choose the grid with the lowest shuffle and comparison cost for ``n_vectors`` unit vectors like ``sample``."""
        candidates = []
        pair_indices = np.triu_indices(len(sample), 1)
        for centre in np.outer(_CENTRE_MEAN_FRACTIONS, sample.mean(0)):
            radii = np.linalg.norm(sample - centre, axis=1)
            # Similar vectors this close to the centre could lie on opposite sides of it and never share a cell.
            if 2 * radii.min() ** 2 <= 1 - threshold:
                continue
            directions = (sample - centre) / radii[:, None]
            counts, edges = np.histogram(
                _collision_probability((directions @ directions.T)[pair_indices]),
                1000,
                (0, 1),
            )
            for cell_bits in range(MIN_CELL_BITS, MAX_CELL_BITS + 1):
                if (
                    n_repetitions := _required_repetitions(
                        radii, cell_bits, threshold, miss_probability
                    )
                ) in _REPETITION_RANGE:
                    n_pairs = (
                        n_vectors
                        / 2
                        * (counts @ edges[1:] ** cell_bits)
                        / max(counts.sum(), 1)
                    )
                    candidates.append(
                        (
                            n_repetitions * (PAIRS_PER_COPY + n_pairs),
                            cell_bits,
                            n_repetitions,
                            centre.tolist(),
                        )
                    )
        return cls(*min(candidates)[1:])
