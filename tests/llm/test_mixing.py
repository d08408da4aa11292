"""Tests for source mixing: every prefix of the schedule stays within one block of the target weights."""

from collections import Counter

import numpy as np
import pytest

from barloom.llm import deadlines, queries
from barloom.llm.deadlines import earliest_deadline_first
from barloom.llm.mixing import (
    OTHER_SOURCES,
    mix,
    schedule_documents,
    schedule_spans,
    compute_tempered_weights,
)
from barloom.session import BROADCAST_ROWS, GROUP_ROWS
from tests.helpers import collect_as_dict, records
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)


def largest_deviation(source_order, weights):
    """Return the maximum deviation, in blocks, of any source from its target share over all schedule prefixes."""
    n_slots = np.arange(len(source_order)) + 1
    total_weight = sum(weights.values())
    counts = {
        source: np.cumsum([slot_source == source for slot_source in source_order])
        for source in weights
    }
    return max(
        np.abs(counts[source] * total_weight - weight * n_slots).max() / total_weight
        for source, weight in weights.items()
    )


def sources(spark, doc_counts):
    source_names = list(Counter(doc_counts).elements())
    return documents(
        spark,
        [
            (doc_id, "ten chars.", None, source)
            for doc_id, source in enumerate(source_names)
        ],
    )


def reference_slots(shares, n_blocks):
    """Return the slot of each (source, block), computed with integer arithmetic and no range partitioning."""
    total = sum(shares.values())
    blocks = [
        (source, block)
        for source in sorted(shares)
        for block in range(n_blocks[source])
    ]
    releases = [block * total // shares[source] for source, block in blocks]
    block_deadlines = [
        -(-(block + 1) * total // shares[source]) for source, block in blocks
    ]
    slots, slot = {}, 0
    while pending := [index for index in range(len(blocks)) if index not in slots]:
        slot = max(slot, min(releases[index] for index in pending))
        slots[
            min(
                (index for index in pending if releases[index] <= slot),
                key=block_deadlines.__getitem__,
            )
        ] = slot
        slot += 1
    assert dict(enumerate(earliest_deadline_first(releases, block_deadlines))) == slots
    return {blocks[index]: slot for index, slot in slots.items()}


@pytest.mark.parametrize(
    "shares", [[1], [5, 3, 2], [50] + [1] * 50, [997, 2, 1], list(range(1, 40))]
)
def test_periodic_schedule_deviates_by_less_than_one_block(shares):
    blocks_per_period = dict(enumerate(shares))
    source_by_slot = {
        slot: source
        for (source, _), slot in reference_slots(
            blocks_per_period, blocks_per_period
        ).items()
    }
    assert (
        largest_deviation(
            [source_by_slot[slot] for slot in range(sum(shares))] * 2,
            dict(enumerate(shares)),
        )
        < 1
    )


@pytest.mark.parametrize("width", [deadlines.RANGE_SLOTS, 10])
def test_mixture_follows_weights_until_a_source_is_exhausted(spark, monkeypatch, width):
    monkeypatch.setattr(deadlines, "RANGE_SLOTS", width)
    docs = sources(spark, {"web": 3000, "books": 300, "code": 500})
    weights = {"web": 5, "books": 3, "code": 2}
    rows = records(
        schedule_documents(docs.repartition(5), weights | {"absent": 4}, block_size=20),
        "slot",
        "block_offset",
    )
    assert len(rows) == 3800 and all(
        row["release"] <= row["slot"] < row["deadline"] for row in rows
    )

    selected = [row for row in rows if row["selected"]]
    assert [row["slot"] for row in selected] == [
        index // 2 for index in range(len(selected))
    ]
    assert largest_deviation([row["source"] for row in selected[::2]], weights) < 1
    assert sum(row["source"] == "books" for row in selected) == 300
    assert [row.doc_id for row in mix(docs, weights, block_size=20).collect()] == [
        row["doc_id"] for row in selected
    ]


@pytest.mark.parametrize("width", [1, 7, 64])
def test_range_partitioned_schedule_matches_single_pass(spark, monkeypatch, width):
    monkeypatch.setattr(deadlines, "RANGE_SLOTS", width)
    rng = np.random.default_rng(width)
    shares = {
        f"s{n}": int(share)
        for n, share in enumerate([700, 311, 97, *rng.integers(1, 30, 40)])
    }
    n_blocks = {
        source: share // 2 + int(rng.integers(1, 4)) for source, share in shares.items()
    }
    rows = records(schedule_documents(sources(spark, n_blocks), shares, block_size=10))
    assert {
        (row["source"], row["block"]): row["slot"] for row in rows
    } == reference_slots(shares, n_blocks)
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)


@pytest.mark.parametrize("heavy", [{}, {"hot": 200, "warm": 37}])
def test_task_size_is_bounded_when_sources_far_exceed_slots_per_range(
    spark, monkeypatch, tune, heavy
):
    def schedule_with_size_check(releases, *args):
        assert len(releases) <= 80
        return earliest_deadline_first(releases, *args)

    monkeypatch.setattr(deadlines, "RANGE_SLOTS", 10)
    monkeypatch.setattr(deadlines, "earliest_deadline_first", schedule_with_size_check)
    tune(GROUP_ROWS, 200)
    shares = {f"s{n}": 1 + (n % 9 == 0) for n in range(403)} | heavy
    n_blocks = {source: 3 * share for source, share in shares.items()}
    rows = records(schedule_documents(sources(spark, n_blocks), shares, block_size=10))
    assert {
        (row["source"], row["block"]): row["slot"] for row in rows
    } == reference_slots(shares, n_blocks)


def test_spans_bound_character_deviation_regardless_of_document_length(spark):
    sizes = np.random.default_rng(0).pareto(1, 600).astype(int) * 20 + 1
    weights = {"a": 6, "b": 3, "c": 1}
    docs = documents(
        spark,
        [
            (n, None, None, "aab"[n % 3] if n % 7 else "c", size)
            for n, size in enumerate(sizes)
        ],
    )
    spans = records(
        schedule_spans(docs, weights, "n_chars", block_size=100), "slot", "block_offset"
    )
    assert sizes.max() > 30 * 100

    selected_chars = Counter()
    chars_by_doc = Counter()
    for span in spans:
        assert span["span_start"] == chars_by_doc[span["doc_id"]]
        chars_by_doc[span["doc_id"]] += span["span_length"]
        if span["selected"]:
            selected_chars[span["source"]] += span["span_length"]
            assert all(
                abs(selected_chars[source] - weight / 10 * selected_chars.total()) < 100
                for source, weight in weights.items()
            )
    assert chars_by_doc == dict(enumerate(sizes)) and selected_chars.total() > 100 * 100


def test_low_weight_sources_keep_their_share_in_long_mixture(spark):
    weights = {"web": 500_000, "light": 19, "rare": 4}
    docs = sources(spark, {"web": 500, "light": 19, "rare": 4})
    rows = records(
        schedule_documents(
            docs, weights, size="IF(source = 'web', 1000, 1)", block_size=1
        )
    )
    assert Counter(row["source"] for row in rows if row["selected"]) == {
        "web": 500,
        "light": 19,
        "rare": 4,
    }
    for row in rows:
        share = weights[row["source"]] / sum(weights.values())
        assert (
            abs(row["block"] - share * row["slot"]) < 1
            and abs(row["block"] + 1 - share * (row["slot"] + 1)) < 1
        )


def test_includes_source_with_share_below_one_block(spark):
    docs = sources(spark, {"hot": 3600, "a": 900, "tiny": 1})
    mixed = records(mix(docs, compute_tempered_weights(docs), block_size=100))
    assert Counter(row["source"] for row in mixed) == {"hot": 1800, "a": 900, "tiny": 1}


def test_schedules_edge_case_rows_and_gives_zero_weight_rows_no_slot(spark):
    rows = [
        (None, text, None, None)
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "x" * 3_000_000]
    ]
    rows += [(1, "a", None, "unlisted"), (2, "b", None, "unwanted")]
    docs = with_conflicting_columns(documents(spark, rows), "slot", "selected")
    scheduled = records(schedule_documents(docs, {OTHER_SOURCES: 1, "unwanted": 0}))
    assert len({(row["slot"], row["block_offset"]) for row in scheduled}) == len(rows)
    assert [
        (row["doc_id"], row["slot"]) for row in scheduled if not row["selected"]
    ] == [(2, None)]


def test_tempered_weights_downweight_large_sources_and_keep_smallest_separate(spark):
    weights = compute_tempered_weights(
        sources(spark, {"hot": 900, "a": 100, "b": 100, "tiny": 3, None: 2})
    )
    expected = {
        "hot": 300 / 505,
        "a": 100 / 505,
        "b": 100 / 505,
        "tiny": 3 / 505,
        OTHER_SOURCES: 2 / 505,
    }
    assert collect_as_dict(weights, "source", "weight") == pytest.approx(expected)


@pytest.mark.parametrize("broadcast_rows", [100_000, 0])
def test_thousands_of_equal_sources_are_fully_selected(spark, tune, broadcast_rows):
    tune(BROADCAST_ROWS, broadcast_rows)
    docs = sources(spark, {f"s{n}": 3 for n in range(5000)})
    rows = records(
        schedule_documents(docs, compute_tempered_weights(docs), block_size=10), "slot"
    )
    assert [row["slot"] for row in rows if row["selected"]] == list(range(15_000))
    assert all(row["block"] == row["slot"] // 5000 for row in rows)
    assert {(row["release"], row["deadline"]) for row in rows} == {
        (0, 5000),
        (5000, 10_000),
        (10_000, 15_000),
    }


def test_query_schedules_every_document(spark, data_dir):
    rows = records(queries.source_mixture(spark, data_dir))
    chars_by_doc = Counter()
    for row in rows:
        chars_by_doc[row["doc_id"]] += row["span_length"]
    assert chars_by_doc == {
        row["doc_id"]: max(len(row["text"]), 1)
        for row in read_sample_rows(data_dir, "documents")
    }
    assert len({row["slot"] for row in rows}) == len(
        {(row["source"], row["block"]) for row in rows}
    )
    assert sum(row["selected"] for row in rows) > 0.8 * len(rows)


def test_empty_input_returns_no_rows_and_invalid_weights_are_rejected(spark):
    empty_df = documents(spark, [])
    assert mix(empty_df, compute_tempered_weights(empty_df)).count() == 0
    with pytest.raises(ValueError, match="weights"):
        schedule_documents(empty_df, {"a": -1})
