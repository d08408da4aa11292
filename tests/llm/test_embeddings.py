"""Tests for near-duplicate vector detection, checked against brute-force pairwise comparison."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom.llm import embeddings, queries, sql
from barloom.llm.arrays import to_struct_array
from barloom.llm.cells import LshGrid
from barloom.llm.embeddings import (
    VectorEncoder,
    VectorDedupConfig,
    find_near_duplicate_vectors,
)
from barloom.llm.tables import EMBEDDINGS
from barloom.llm.tiles import Tile
from barloom.session import BROADCAST_ROWS, GROUP_ROWS
from tests.helpers import make_arrow_table, assert_same_rows, make_df, records, run_sql
from tests.llm.helpers import reference_components, with_conflicting_columns


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_pairs_with_cosine(cosine, n_pairs, n_dimensions=64, seed=0):
    base, other = unit(
        np.random.default_rng(seed).normal(size=(2, n_pairs, n_dimensions))
    )
    orthogonal = unit(other - base * (base * other).sum(1, keepdims=True))
    return np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])


def make_clustered_vectors(n_vectors, typical_cosine, seed=0):
    """Generate unit vectors clustered around a common direction."""
    noise = np.random.default_rng(seed).normal(size=(n_vectors, 64)) / 8
    return unit(
        np.sqrt(typical_cosine) * np.eye(64)[seed] + np.sqrt(1 - typical_cosine) * noise
    )


def mean_shared_cells(tile):
    """Return the mean number of LSH cells shared by a pair of vectors on the tile's left side."""
    cell_sizes = np.concatenate(
        [
            np.unique(cells, return_counts=True)[1]
            for cells in tile.matrix("cells")[tile.left].T
        ]
    )
    return (cell_sizes * (cell_sizes - 1)).sum() / (
        len(tile.left) * (len(tile.left) - 1)
    )


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, sql.EMBEDDING_NEAR_DUPLICATES)
    assert_same_rows(queries.embedding_near_duplicates(spark, data_dir), expected)


def test_job_finds_injected_near_duplicates_in_clustered_vectors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(embeddings, "FIT_FROM", 300)
    rows = [
        (None, 0),
        ([0.0] * 64, 0),
        ([1.0, 2.0], 0),
        ([2.0, 4.0], 0),
        *[([3.0, 4.0], 3)] * 301,
    ]
    for label, (size, cosine) in enumerate([(1500, 0.75), (400, 0.5), (100, 0.75)]):
        vectors = make_clustered_vectors(size, cosine, seed=label)
        near_duplicates = vectors[:50] + np.random.default_rng(9).normal(
            0, 0.04, (50, 64)
        )
        rows += [
            (vector, label) for vector in np.vstack([vectors, near_duplicates]).tolist()
        ]
    pq.write_table(
        make_arrow_table(EMBEDDINGS, [(n, *row) for n, row in enumerate(rows)]),
        tmp_path / "embeddings.parquet",
    )
    expected = run_sql(tmp_path, sql.EMBEDDING_NEAR_DUPLICATES)
    assert expected["n_links"].to_pylist().count(1) > 250
    assert_same_rows(queries.embedding_near_duplicates(spark, str(tmp_path)), expected)


def test_centred_grid_reduces_candidate_pairs_and_preserves_recall_at_threshold():
    config, vectors, others = VectorDedupConfig(), *np.split(
        make_clustered_vectors(2000, 0.75), 2
    )
    # Each near-duplicate is rotated towards another vector in the cluster, so it is closer to the centroid than most.
    orthogonal = unit(others - vectors * (vectors * others).sum(1, keepdims=True))
    paired_vectors = np.vstack(
        [vectors, 0.93 * vectors + np.sqrt(1 - 0.93**2) * orthogonal]
    )
    collision_rates = []
    sides = np.repeat(np.int8([-1, 1]), 1000)
    # Baseline: a grid sized for one million uncorrelated vectors.
    uncentred_tile = Tile(
        to_struct_array(
            side=sides, **VectorEncoder(0, 64).encode(paired_vectors, LshGrid(12, 38))
        )
    )
    for n_vectors in (1e6, 1e8):
        grid = LshGrid.fit(
            paired_vectors[::4], n_vectors, config.threshold, config.miss_probability
        )
        tile = Tile(
            to_struct_array(
                side=sides, **VectorEncoder(0, 64).encode(paired_vectors, grid)
            )
        )
        left, right = np.split(tile.matrix("cells"), 2)
        collision_rates.append(mean_shared_cells(tile))
        assert ((left == right).any(1) & np.diag(config.may_link(tile))).mean() > 0.99
        assert config.may_link(tile).mean() < config.may_link(uncentred_tile).mean() / 3
    assert (
        collision_rates[0] < mean_shared_cells(uncentred_tile) / 4
        and collision_rates[1] < collision_rates[0] / 5
    )


@pytest.mark.parametrize("group_rows, n_dimensions", [(0, 64), (40, 100)])
def test_link_counts_are_exact_with_and_without_cell_splitting(
    spark, tune, group_rows, n_dimensions
):
    tune(GROUP_ROWS, group_rows)
    tune(BROADCAST_ROWS, 0 if group_rows else 1000)
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=n_dimensions) + rng.normal(0, 0.3, (300, n_dimensions))
    borderline_pairs = [
        make_pairs_with_cosine(cosine, 100, n_dimensions, seed)
        for seed, cosine in enumerate([0.930001, 0.929999])
    ]
    vectors = np.vstack(
        [*borderline_pairs, cluster, np.tile(cluster[:2], (100, 1)), cluster[:50] * 7]
    )
    labels = np.arange(len(vectors)) >= len(vectors) - 25

    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    expected = [
        {
            "vec_id": vec_id,
            "n_links": adjacency[vec_id].sum() - 1,
            "component_id": component_id,
            "kept": component_id == vec_id,
        }
        for vec_id, component_id in reference_components(
            range(len(vectors)), zip(*np.nonzero(adjacency))
        ).items()
    ]
    df = make_df(
        spark,
        EMBEDDINGS,
        zip(range(len(vectors)), vectors.tolist(), labels.astype(int).tolist()),
    )
    assert records(find_near_duplicate_vectors(df), "vec_id") == expected


def test_invalid_vectors_have_no_links_and_duplicate_ids_count_once(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-320, 1e-320], 1),
        (32, [1.0, 1.0], 1),
        (32, [1.0, 1.0], 1),
    ]
    actual = records(
        find_near_duplicate_vectors(
            with_conflicting_columns(make_df(spark, EMBEDDINGS, rows), "n_links")
        ),
        "vec_id",
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, 22]]
    assert [tuple(row.values()) for row in actual] == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, EMBEDDINGS, [])).count() == 0


def test_cosine_estimates_are_unbiased_and_prune_most_dissimilar_pairs():
    config = VectorDedupConfig()
    sides = np.repeat(np.int8([-1, 1]), 1000)
    tile = Tile(
        to_struct_array(
            side=sides,
            **VectorEncoder(0, 64).encode(
                make_pairs_with_cosine(0.93, 1000), LshGrid(4, 1)
            )
        )
    )
    cosines, std_devs = (np.diag(matrix) for matrix in config.estimate(tile))
    assert cosines.mean() == pytest.approx(0.93, abs=0.005)
    assert cosines.std() <= std_devs.mean()
    assert np.diag(config.may_link(tile)).all() and config.may_link(tile).sum() < 1010
