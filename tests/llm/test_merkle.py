"""Tests for the Merkle manifest, checked against a reference that sorts the leaves and hashes level by level."""

from hashlib import sha256

import numpy as np
import pytest

from barloom.llm import bitmap_ranks, queries
from barloom.llm.bitmap_ranks import RankIndex
from barloom.llm.merkle import (
    LEAF_FIELDS,
    Manifest,
    TreeShape,
    audit_copy,
    compute_leaves,
)
from barloom.llm.tables import DOCUMENTS
from barloom.session import GROUP_ROWS
from tests.helpers import make_df, collect_as_dict, records
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_runs_no_python,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    values = (row[name] for name in LEAF_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the root hash and each leaf's inclusion proof: the siblings before and after its path at each level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for proof, (parent, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                {
                    "before": "".join(sibling_groups[parent][:offset]),
                    "after": "".join(sibling_groups[parent][offset + 1 :]),
                }
            )
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity=3):
    sources = sorted(
        {row["source"] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_rows = sorted(rows, key=lambda row: row["doc_id"])
    rows_per_source = [
        [row for row in sorted_rows if row["source"] == source] for source in sources
    ]
    subtrees = [
        reference_merkle_tree(list(map(plain_leaf, source_rows)), arity)
        for source_rows in rows_per_source
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return {
        row["doc_id"]: dict(
            position=position,
            leaf=plain_leaf(row),
            subroot=subroot,
            root=root,
            proof=proof + subroot_proof,
        )
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_per_source, subtrees, subroot_proofs
        )
        for position, (row, proof) in enumerate(zip(source_rows, proofs))
    }


def reference_audit(original_rows, copied_rows):
    manifest = reference_manifest(original_rows)
    audit = []
    for row in sorted(copied_rows, key=lambda row: row["doc_id"]):
        entry = manifest[row["doc_id"]]
        node = plain_leaf(row)
        proof = entry.pop("proof")
        for step in proof:
            node = digest(step["before"], node, step["after"])
        proof_hash = digest(*(step["before"] + step["after"] for step in proof))
        verification = dict(
            proof_sha256=proof_hash,
            folded_root=node,
            verified=plain_leaf(row) == entry["leaf"],
        )
        audit.append(
            entry | verification | {"doc_id": row["doc_id"], "source": row["source"]}
        )
    return audit


def assert_manifest_matches_reference(manifest, docs_df, arity=3):
    expected = reference_manifest(records(docs_df), arity)
    actual = records(manifest.verify(compute_leaves(docs_df)))
    assert len(actual) == len(expected) and all(row["verified"] for row in actual)
    assert {
        row["doc_id"]: {name: row[name] for name in expected[row["doc_id"]]}
        for row in actual
    } == expected


def test_rank_index_ranks_dense_and_sparse_ids_within_each_group(spark, monkeypatch):
    monkeypatch.setattr(bitmap_ranks, "PAGE_BITS", 18)
    sparse_ids = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 300).tolist()
    groups = {
        "dense": list(range(-5000, 5000, 3)),
        "scattered": [*sparse_ids, -(2**63), 2**63 - 1, -1, 63, 64],
        "": [7],
    }
    indexed_keys = [
        (group, member_id) for group, ids in groups.items() for member_id in ids
    ]
    missing_keys = [
        ("dense", 0),
        ("dense", 10**6),
        ("scattered", 200),
        ("unknown", 7),
        ("", None),
    ]

    index, max_group_size = RankIndex.build(
        make_df(spark, "_group string, _id bigint", indexed_keys * 2).repartition(5)
    )
    ranked_df = index.rank(
        make_df(spark, "_group string, _id bigint", indexed_keys + missing_keys)
    )

    expected = {
        (group, member_id): rank
        for group, ids in groups.items()
        for rank, member_id in enumerate(sorted(ids))
    }
    assert {
        (row["_group"], row["_id"]): row["_rank"] for row in records(ranked_df)
    } == expected | dict.fromkeys(missing_keys)
    assert (
        max_group_size == len(groups["dense"])
        and index.containers.filter("_group = 'dense'").count() == 4
    )


def test_job_generates_inclusion_proof_for_every_document(spark, small_data_dir):
    rows = read_sample_rows(small_data_dir, "documents")
    result_df = queries.manifest_proofs(spark, small_data_dir)
    assert records(result_df, "doc_id") == reference_audit(rows, rows)
    assert_runs_no_python(result_df)


def test_audit_flags_only_documents_with_stripped_newlines(spark, data_dir):
    rows = read_sample_rows(data_dir, "documents")
    # Deliberately corrupt the copy by stripping newlines from documents with odd IDs.
    copied_rows = [
        (
            row | {"text": row["text"].replace("\n", "")}
            if row["text"] and row["doc_id"] % 2
            else row
        )
        for row in rows
    ]

    actual = records(
        audit_copy(
            make_df(spark, DOCUMENTS, rows), make_df(spark, DOCUMENTS, copied_rows)
        ),
        "doc_id",
    )

    assert actual == reference_audit(rows, copied_rows) and {
        row["verified"] for row in actual
    } == {True, False}


@pytest.mark.parametrize("shape", [TreeShape(3, 2), TreeShape(2, 4)])
def test_multi_tier_manifest_matches_reference_across_source_sizes(spark, tune, shape):
    tune(GROUP_ROWS, 16)
    names = [None, "", "=", "é", "z", "￿", "😀", *map(str, range(21))]
    sources = [
        name
        for name, size in zip(names, [82, *range(1, 28)], strict=True)
        for _ in range(size)
    ]
    ids = np.random.default_rng(1).permutation(len(sources)) * 1001 - 50_000
    docs_df = documents(
        spark,
        [(int(n), f"text {n}", "en", source, 5) for n, source in zip(ids, sources)],
    ).repartition(3)
    assert_manifest_matches_reference(
        Manifest.build(compute_leaves(docs_df), shape), docs_df, shape.arity
    )


def test_saved_manifest_deduplicates_dirty_input_and_rejects_changed_rows(
    spark, tmp_path
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "-", random_text(100, 0) * 3000]),
        (20, "same", "en", "a", 4),
        (21, "same", "en", "a", 4),
    ]
    clean_df = documents(spark, rows)
    dirty_df = with_conflicting_columns(
        documents(spark, [*rows, *rows[-3:], (None, "nameless")]),
        "leaf",
        "proof",
        "root",
        "_group",
    )
    Manifest.build(compute_leaves(dirty_df)).save(str(tmp_path))

    manifest = Manifest.load(spark, str(tmp_path))

    assert_manifest_matches_reference(manifest, clean_df)
    assert collect_as_dict(manifest.sources(), "source", "n_leaves") == {
        None: len(rows) - 2,
        "a": 2,
    }
    changed_rows = [
        (0, ""),
        (1, None),
        (20, "same", "de", "a", 4),
        (21, "same", "en", "b", 4),
        (99, "new"),
        (None, "x"),
    ]
    actual = records(
        manifest.verify(
            compute_leaves(documents(spark, [*changed_rows, rows[3], rows[3]]))
        ),
        "doc_id",
    )
    assert [row["verified"] for row in actual] == [
        False,
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert [row["position"] for row in actual] == [0, 1, 3, 0, None, None, None]


def test_duplicate_id_keeps_max_leaf_hash_and_single_leaf_is_root(spark):
    leaves_df = compute_leaves(documents(spark, [(1, "one"), (1, "other")]))
    dropped_row, kept_row = records(Manifest.build(leaves_df).verify(leaves_df), "leaf")
    assert (kept_row["root"], kept_row["subroot"], kept_row["proof"]) == (
        kept_row["leaf"],
        kept_row["leaf"],
        [],
    )
    assert (
        kept_row["verified"],
        dropped_row["verified"],
        dropped_row["recorded_leaf"],
    ) == (True, False, kept_row["leaf"])


def test_manifest_diff_reports_added_altered_and_removed_documents_without_text(spark):
    ids = [-(2**63), -4097, -1, 0, 63, 64, 4095, 4096, 2**63 - 1, *range(100, 4000, 97)]
    old_rows = {
        n: (n, f"text {n}", "en", [None, "", "same"][i % 3]) for i, n in enumerate(ids)
    }
    new_rows = old_rows | {
        -4097: (-4097, None, "en", ""),
        0: (0, "text 0", "en", "other"),
        5: (5, "", None, None),
    }
    del new_rows[-(2**63)]
    leaf_dfs = [
        compute_leaves(documents(spark, rows.values())) for rows in (old_rows, new_rows)
    ]
    old_manifest = Manifest.build(leaf_dfs[0], TreeShape(3, 2))
    new_manifest = Manifest.build(leaf_dfs[1])

    assert records(old_manifest.leaves(), "doc_id") == records(leaf_dfs[0], "doc_id")
    assert [
        tuple(row.values())
        for row in records(old_manifest.changes_to(new_manifest), "doc_id", "change")
    ] == [
        (-(2**63), None, "removed"),
        (-4097, "", "altered"),
        (0, "other", "added"),
        (0, None, "removed"),
        (5, None, "added"),
    ]


def test_amended_manifest_matches_updated_corpus_and_rejects_stale_root(spark):
    old_rows = {
        n: (n, f"text {n}", "en", [None, "a", "b"][n % 3]) for n in range(-10, 20)
    } | {50: (50, "", None, "lone")}
    changed_rows = {
        0: (0, None, "en", None),
        1: (1, "text 1", "en", "b"),
        99: (99, "new", "de", "c"),
    }
    corpus_df = documents(
        spark, [row for n, row in (old_rows | changed_rows).items() if n not in (5, 50)]
    )
    upserts_df = with_conflicting_columns(
        compute_leaves(
            documents(
                spark, [*changed_rows.values(), changed_rows[99], (None, "nameless")]
            )
        ),
        "_group",
    )
    deletes_df = make_df(spark, "doc_id bigint", zip([5, 5, 50, 99, 1234, None]))

    amended_manifest = Manifest.build(
        compute_leaves(documents(spark, old_rows.values())), TreeShape(3, 2)
    ).amended(upserts_df, deletes_df)

    assert_manifest_matches_reference(amended_manifest, corpus_df)
    for docs_df, is_current in (
        (corpus_df, True),
        (documents(spark, old_rows.values()), False),
    ):
        root = reference_manifest(records(docs_df))[2]["root"].upper()
        assert {
            row["verified"]
            for row in records(amended_manifest.verify(compute_leaves(corpus_df), root))
        } == {is_current}


def test_empty_manifest_verifies_no_documents(spark):
    manifest = Manifest.build(compute_leaves(documents(spark, [])))
    assert manifest.sources().count() == 0
    assert collect_as_dict(
        manifest.verify(compute_leaves(documents(spark, ["x"]))), "verified", "root"
    ) == {False: None}
