"""Tests for MinHash near-duplicate detection against a brute-force pairwise reference. All texts are synthetic."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import queries, sql
from barloom.llm.minhash import (
    DOCUMENTS_PER_BLOCK,
    RANDOM_MATCH_PROBABILITY,
    MinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from barloom.session import BROADCAST_ROWS, GROUP_ROWS
from tests.helpers import assert_same_rows, collect_as_dict, records, run_sql
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    random_text,
    with_conflicting_columns,
)


def shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def brute_force_dedup(texts, shingle_size=5):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    pairs = combinations(
        [doc_id for doc_id, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for doc_id, component_id in reference_components(
            range(len(texts)), edges
        ).items()
    ]


def altered(text, n_changes, seed):
    words = text.split()
    rng = np.random.default_rng(seed)
    for index in rng.integers(len(words), size=n_changes):
        words[index] = f"change{rng.integers(3)}"
    return " ".join(words)


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, sql.TEXT_NEAR_DUPLICATES)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.text_near_duplicates(spark, data_dir), expected)


def test_matches_brute_force_on_edge_cases_chains_and_borderline_pairs(spark):
    words = random_text(400, 0).split()
    long_text = random_text(150_000, 1)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    # Sharing 40 of 50 shingles just meets the Jaccard threshold; sharing 39 does not.
    borderline = [
        " ".join(random_text(54, seed).split()[:size])
        for seed in range(2, 62)
        for size in (54, 43 + seed % 2)
    ]
    short_texts = [
        "Two words",
        "two\tWORDS ",
        "words two",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *borderline,
        *short_texts,
        long_text,
        f"{long_text[100_000:]} end",
    ]
    assert records(
        find_near_duplicates(with_conflicting_columns(documents(spark, texts), "kept")),
        "doc_id",
    ) == brute_force_dedup(texts)


def test_splitting_large_sparse_groups_into_blocks_loses_no_matches(spark, tune):
    tune(DOCUMENTS_PER_BLOCK, 16)
    tune(GROUP_ROWS, 20)
    tune(BROADCAST_ROWS, 0)
    near_duplicates = [
        altered(random_text(90, 0), 1 + seed % 4, seed) for seed in range(300)
    ]
    shared_prefix_texts = [
        f"{random_text(60, 1)} {random_text(6 + seed % 12, seed)}"
        for seed in range(2, 150)
    ]
    texts = [
        *near_duplicates,
        *shared_prefix_texts,
        *[random_text(30, 999)] * 200,
        *[None] * 50,
    ]
    assert records(
        find_near_duplicates(documents(spark, texts)), "doc_id"
    ) == brute_force_dedup(texts)


def test_keeps_one_row_per_component_and_id_and_preserves_columns(spark):
    rows = [
        (1, "a b", "en"),
        (1, "a b", "en"),
        (2, "A B", "de"),
        (3, "c"),
        (3, "d"),
        (None, "e"),
        (4, None),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept")
    )
    assert collect_as_dict(deduplicated_df, "doc_id", "text") == {
        1: "a b",
        3: "d",
        4: None,
        5: None,
    }
    assert {"lang", "kept", "id"} <= set(deduplicated_df.columns)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("n_shared", [0, 50, 160])
def test_corrected_signature_agreement_is_unbiased_jaccard_estimate(n_shared):
    pairs = [
        (words[:200], words[200 - n_shared :][:200])
        for words in (random_text(400, seed).split() for seed in range(200))
    ]
    sketches = MinHash(shingle_words=1).sketch(
        pa.array([" ".join(doc_words) for pair in pairs for doc_words in pair])
    )
    bits = np.unpackbits(
        sketches.field("signature").flatten().to_numpy().view(np.uint8)
    ).reshape(200, 2, -1, 2)
    agreement = (bits[:, 0] == bits[:, 1]).all(2).mean()
    assert (agreement - RANDOM_MATCH_PROBABILITY) / (
        1 - RANDOM_MATCH_PROBABILITY
    ) == pytest.approx(n_shared / (400 - n_shared), abs=0.01)


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        MinHash(threshold=0)
