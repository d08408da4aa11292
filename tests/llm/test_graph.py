"""Tests for connected components and running totals."""

from collections import defaultdict

import numpy as np
import pytest

from barloom.llm.graph import (
    EDGES_PER_BLOCK,
    connected_components,
    local_connected_components,
)
from barloom.llm.prefix_sums import compute_running_totals
from barloom.session import GROUP_ROWS
from tests.helpers import make_df, collect_as_dict, records
from tests.llm.helpers import reference_components


@pytest.mark.parametrize("seed", range(5))
def test_local_components_are_labelled_by_min_node_id(seed):
    src, dst = np.random.default_rng(seed).integers(300, size=(2, 200))
    assert dict(
        enumerate(local_connected_components(300, src, dst))
    ) == reference_components(range(300), zip(src, dst))


@pytest.mark.parametrize("block_links", [10_000, 300])
def test_components_of_chains_stars_and_self_loops_are_independent_of_block_size(
    spark, tune, block_links
):
    tune(EDGES_PER_BLOCK, block_links)
    tune(GROUP_ROWS, 100)
    chain = [(node, node + 1) for node in range(-200, 200)]
    star = [(5000, leaf) for leaf in range(1000, 1300)]
    edges = [*chain, *star, *star[:5], (7000, 7000), (2**63 - 1, -(2**63))]
    components_df = connected_components(make_df(spark, "x bigint, y bigint", edges))
    assert collect_as_dict(components_df, "id", "component") == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_running_totals_are_exclusive_prefix_sums_per_group(spark):
    df = spark.range(3000).selectExpr(
        "id DIV 2 AS id", "least(id % 5, 2) AS kind", "id DIV 2 % 7 + 1 AS amount"
    )
    prefix_sums_df, totals_df = compute_running_totals(df, "kind", ["id"], "amount")
    expected_totals = defaultdict(int)
    for row in records(prefix_sums_df, "_before"):
        assert row["_before"] == expected_totals[row["kind"]]
        expected_totals[row["kind"]] += row["amount"]
    assert collect_as_dict(totals_df, "kind", "_total") == expected_totals
