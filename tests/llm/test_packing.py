"""Tests for sequence packing: plans are valid, close to the lower bound, and round-trip exactly."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from barloom.llm.packing_plan import ConfigurationProgram, plan_sequences
from barloom.llm.tokenizer import DocumentEncoder
from tests.helpers import make_df, records
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    as_bytes,
    documents,
    reference_token_ids,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

TOKENIZER = "byte_bpe_50k.json"


def count_sequences(lengths, capacity):
    plan = plan_sequences(np.bincount(lengths, minlength=capacity + 1))
    assert all(sum(configuration) <= capacity for configuration in plan)
    assert Counter(
        length for configuration in plan.elements() for length in configuration
    ) == Counter(lengths.tolist())
    return plan.total()


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def reference_pieces(doc_id, token_ids, capacity):
    ends = range(len(token_ids), 0, -capacity)[::-1]
    return [
        (doc_id, n, max(end - capacity, 0), as_bytes(token_ids[:end][-capacity:]))
        for n, end in enumerate(ends)
    ]


def test_plan_is_optimal_where_greedy_packing_needs_two_ninths_more_sequences():
    assert (
        count_sequences(np.repeat([1034, 532, 522, 492], [600, 600, 600, 1200]), 2048)
        == 900
    )


@pytest.mark.parametrize("n_pieces", [300, 50_000])
def test_packs_typical_lengths_near_lower_bound(n_pieces):
    lengths = np.random.default_rng(0).lognormal(5, 1, n_pieces).astype(int) % 512 + 1
    assert count_sequences(lengths, 512) <= 1.002 * lengths.sum() / 512 + 2


def test_small_gaps_do_not_accumulate_into_extra_sequences():
    lengths = np.random.default_rng(7).lognormal(6, 1.1, 80_000).astype(int) % 2048 + 1
    assert count_sequences(lengths, 2048) <= -(-lengths.sum() // 2048) + 1


@pytest.mark.parametrize(
    "length, expected", [(1, 1), (683, 500), (1024, 500), (1025, 1000), (2048, 1000)]
)
def test_packs_equal_length_pieces(length, expected):
    assert count_sequences(np.full(1000, length), 2048) == expected


@pytest.mark.parametrize("seed", range(30))
def test_plan_covers_random_histogram_exactly(seed):
    rng = np.random.default_rng(seed)
    histogram = np.zeros(rng.integers(2, 200), np.int64)
    lengths = rng.integers(1, len(histogram), rng.integers(1, 12))
    histogram[lengths] = 10 ** rng.uniform(0, 11, len(lengths))
    for configuration, count in plan_sequences(histogram).items():
        assert sum(configuration) < len(histogram)
        np.subtract.at(histogram, list(configuration), count)
    assert not histogram.any()


def test_fractional_solution_matches_demand_for_every_length():
    demand = np.bincount(
        np.random.default_rng(0).integers(20, 200, 100_000), minlength=257
    )
    program = ConfigurationProgram(demand)
    program.solve(demand, 500)
    np.testing.assert_allclose(program.price(), demand, rtol=0.02)


def test_query_packs_every_piece_of_every_document(spark, small_data_dir):
    rows = read_sample_rows(small_data_dir, "documents")
    token_ids = reference_token_ids(TOKENIZER, [row["text"] for row in rows], end_id=0)
    expected = [
        piece
        for row, doc_tokens in zip(rows, token_ids)
        for piece in reference_pieces(row["doc_id"], doc_tokens, 2048)
    ]
    pieces = records(queries.packed_pieces(spark, small_data_dir), "doc_id", "piece")

    digests = [
        (*piece_key, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for *piece_key, token_bytes in sorted(expected)
    ]
    assert [tuple(piece.values())[:5] for piece in pieces] == digests
    assert len(assert_gapless(pieces, 2048)) <= sum(map(len, token_ids)) / 2048 + 3


def test_edge_case_long_and_duplicate_documents_round_trip(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(20_000, 0), " a" * 63, " a" * 64]),
        *[(50, "again")] * 300,
        (None, "none"),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), DocumentEncoder(spark, TOKENIZER, 0), capacity=32
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df, "offset"), capacity=32)
    assert_gapless(records(packed_df), 32)

    actual = Counter()
    for sequence in records(assemble_sequences(packed_df)):
        bounds = [4 * offset for offset in (*sequence["offsets"], sequence["n_tokens"])]
        actual.update(
            (doc_id, sequence["ids"][start:end])
            for doc_id, start, end in zip(sequence["doc_ids"], bounds, bounds[1:])
        )
    token_ids = reference_token_ids(TOKENIZER, [text for _, text in rows], end_id=0)
    assert actual == Counter(
        (row[0], piece[-1])
        for row, doc_tokens in zip(rows, token_ids)
        for piece in reference_pieces(0, doc_tokens, 32)
    )


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_piece_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="cannot be packed"):
        pack_pieces(
            make_df(spark, "doc_id bigint, length bigint", [(1, length)]),
            capacity=32,
            identity=["doc_id"],
        )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), DocumentEncoder(spark, TOKENIZER, 0)
            )
        ).count()
        == 0
    )
