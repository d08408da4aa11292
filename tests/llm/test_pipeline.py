"""Tests for the corpus pipeline. The injected documents are synthetic."""

import numpy as np
import pytest

from barloom.session import materialize
from corpus_pipeline import (
    COLUMNS,
    STAGES,
    keep_known_languages,
    mix_sources,
    pack_sequences,
    run,
)
from tests.helpers import collect_as_dict, records, table
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def test_each_stage_removes_only_its_target_documents(spark):
    clean_rows = [
        (n, random_text(400, n), "xx", "hot" if n >= 60 else f"small{n % 2}")
        for n in range(360)
    ]
    bad_rows_by_stage = {
        "language_id": [(1000, None), (1001, "1 2 3 " * 50), (1002, "漢字 かな " * 50)],
        "quality_rules": [
            (1003, random_text(49, 0)),
            (1004, f"{random_text(30, 0)} " * 5),
            (1005, random_text(99, 0) + " |" * 20),
        ],
        "minhash_near_dedup": [
            (1006, random_text(400, 0).upper()),
            (1007, f"{random_text(390, 1)} and a new end"),
        ],
    }
    docs = documents(
        spark, clean_rows + [row for rows in bad_rows_by_stage.values() for row in rows]
    )
    removed_ids = {}
    for name, stage in STAGES:
        input_docs, docs = docs, materialize(
            stage(
                spark, with_conflicting_columns(docs, "kept", "score", "slot"), "unused"
            )
        )
        removed_ids[name] = {
            row.doc_id for row in input_docs.join(docs, "doc_id", "anti").collect()
        }
        assert tuple(docs.columns) == COLUMNS or name == STAGES[-1][0]

    assert {name: removed_ids[name] for name in bad_rows_by_stage} == {
        name: set(dict(rows)) for name, rows in bad_rows_by_stage.items()
    }
    assert min(removed_ids["source_mixing"]) >= 60 and 300 - len(
        removed_ids["source_mixing"]
    ) == pytest.approx(100, abs=15)
    assert not removed_ids["best_fit_packing"]


# Expected output IDs per stage, given the edge-case texts (IDs 0-6), a duplicated long text (ID 50) and an all-null row.
EDGE_CASE_IDS_BY_STAGE = {
    "language_id": [3, 4, 5, 6, 50, 50],
    "quality_rules": [50, 50],
    "minhash_near_dedup": [*range(7), 50],
    "source_mixing": [*range(7), 50, 50, None],
    "best_fit_packing": [*range(7), 50, 50, None],
}


@pytest.mark.parametrize("name, stage", STAGES)
def test_every_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    valid_row = (50, random_text(60_000, 0), "xx", "a", None)
    distinct_language_rows = [
        (n, text, f"l{n}") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    result = records(
        stage(
            spark,
            documents(spark, [*distinct_language_rows, valid_row, valid_row, (None,)]),
            "unused",
        ),
        "doc_id",
    )
    assert [
        row["doc_id"] for row in result if not row.get("piece")
    ] == EDGE_CASE_IDS_BY_STAGE[name]
    assert stage(spark, documents(spark, []), "unused").count() == 0


def test_drops_untrained_languages_and_labels_known_ones(spark, data_dir):
    ground_truth = {
        row["doc_id"]: row for row in read_sample_rows(data_dir, "documents")
    }
    rows = [
        (
            doc_id,
            row["text"],
            None if row["lang"] == "de" or doc_id % 2 else row["lang"],
        )
        for doc_id, row in ground_truth.items()
    ]

    lang_by_id = collect_as_dict(
        keep_known_languages(spark, documents(spark, rows), "unused", ["en", "fr"]),
        "doc_id",
        "lang",
    )

    for lang, expected in {"de": None, "es": None, "en": "en", "fr": "fr"}.items():
        assert (
            np.mean(
                [
                    lang_by_id.get(doc_id) == expected
                    for doc_id, row in ground_truth.items()
                    if row["lang"] == lang
                ]
            )
            > 0.96
        )


def test_packed_sequences_follow_mixture_order(spark):
    # One source has long texts and another has short ones, which packing by length alone would place far apart.
    sizes = {"long": (100, 400), "mixed": (100, 330), "short": (800, 40)}
    rows = [
        (source, n_words + n % 20)
        for source, (n_docs, n_words) in sizes.items()
        for n in range(n_docs)
    ]
    docs = documents(
        spark,
        [
            (n, random_text(n_words, n), "xx", source)
            for n, (source, n_words) in enumerate(rows)
        ],
    )
    mixed_df = mix_sources(spark, docs, "unused")
    position_by_id = {
        row.doc_id: position
        for position, row in enumerate(mixed_df.select("doc_id").collect())
    }

    pieces = table(
        pack_sequences(spark, materialize(mixed_df), "unused").drop("ids")
    ).to_pandas()

    pieces = pieces.assign(
        source=[rows[n][0] for n in pieces["doc_id"]],
        place=pieces["doc_id"].map(position_by_id),
    )
    longest_piece_positions = (
        pieces.sort_values(["length", "place"], ascending=[False, True])
        .groupby("sequence_id")["place"]
        .first()
    )
    assert longest_piece_positions.is_monotonic_increasing and list(
        longest_piece_positions.index
    ) == list(range(len(longest_piece_positions)))
    cumulative_tokens = (
        pieces.pivot_table("length", "sequence_id", "source", "sum", 0)
        .cumsum()
        .to_numpy()
    )
    expected_tokens = np.outer(
        cumulative_tokens.sum(axis=1),
        cumulative_tokens[-1] / cumulative_tokens[-1].sum(),
    )
    assert (
        len(longest_piece_positions) > 150
        and np.abs(cumulative_tokens - expected_tokens).max() < 6 * 2048
    )


def test_end_to_end_run_packs_most_good_documents_without_duplicates(
    spark, small_data_dir
):
    packed_ids = {row["doc_id"] for row in records(run(spark, small_data_dir))}
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(small_data_dir, "documents")
    }
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > len(texts) / 2
    )
    assert not packed_ids & {
        row["doc_id"]
        for row in read_sample_rows(small_data_dir, "labels")
        if row["quality"] == 0
    }
