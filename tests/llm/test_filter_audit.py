"""Tests for the filter order audit, checked against applying every filter permutation to every row."""

from collections import Counter
from itertools import compress, permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom.llm import queries, sql
from barloom.llm.filter_audit import (
    audit_filter_orders,
    compute_order_costs,
    iter_removal_intervals,
)
from barloom.llm.tables import DOCUMENTS, LABELS
from barloom.llm.text_filters import (
    FAILURE_COLUMNS,
    QualityThresholds,
    flag_quality_failures,
    with_labels,
)
from barloom.session import BROADCAST_ROWS, GROUP_ROWS
from tests.helpers import make_arrow_table, assert_same_rows, make_df, records, run_sql
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("n_filters", [1, 2, 5])
def test_removal_intervals_cover_each_order_once_at_first_failing_step(n_filters):
    for mask in range(1 << n_filters):
        covered = [
            (rank, step)
            for step, *bounds in iter_removal_intervals(mask, n_filters)
            for rank in range(*bounds)
        ]
        failures_per_order = (
            [mask >> bit & 1 for bit in order]
            for order in permutations(range(n_filters))
        )
        assert sorted(covered) == [
            (rank, failures.index(1) + 1)
            for rank, failures in enumerate(failures_per_order)
            if mask
        ]


def test_audit_of_arbitrary_conditions_matches_brute_force(spark):
    flags = (
        np.random.default_rng(0).choice([True, False, False, None], (300, 5)).tolist()
    )
    rows = [(["a", "", None, "a"][n % 4], *row) for n, row in enumerate(flags)] + [
        ("clean", *[False] * 5)
    ]
    df = make_df(
        spark,
        "step string, kept boolean, _mask boolean, part boolean, removed boolean, dear boolean",
        rows,
    )
    filters = {"z": "removed", "w": "kept", "x": "_mask", "y": "part"}

    actual = records(
        audit_filter_orders(df, filters, "step", {"lost": "dear"}),
        "part",
        "filter_order",
        "step",
    )

    expected, removal_totals = [], Counter()
    for group in ("", "a", "clean"):
        group_rows = [
            (set(compress("wxyz", row[1:])), row[5])
            for row in rows
            if (row[0] or "") == group
        ]
        for order in permutations("wxyz"):
            remaining = group_rows
            for step, filter_id in enumerate(order, start=1):
                removed, remaining = [
                    row for row in remaining if filter_id in row[0]
                ], [row for row in remaining if filter_id not in row[0]]
                n_failing = sum(filter_id in row[0] for row in group_rows)
                n_exclusive = sum(row[0] == {filter_id} for row in group_rows)
                counts = (
                    len(remaining),
                    len(removed),
                    n_failing - len(removed),
                    n_exclusive,
                    [r[1] for r in removed].count(True),
                )
                expected.append((group, "".join(order), step, *counts))
                removal_totals[group, filter_id] += len(removed)
    assert [tuple(row.values()) for row in actual] == [
        (*row, removal_totals[row[0], row[1][row[2] - 1]]) for row in expected
    ]


def test_order_cost_sums_filter_costs_over_evaluated_rows(spark):
    def compute_row_cost(order, failures):
        n_evaluated = next(
            (
                step
                for step, filter_id in enumerate(order, start=1)
                if failures["abc".index(filter_id)]
            ),
            3,
        )
        return sum(costs.get(filter_id, 0) for filter_id in order[:n_evaluated])

    costs = {"a": 10, "b": 0.5}
    groups = {
        "clean": [[False] * 3],
        "mixed": (np.random.default_rng(0).random((100, 3)) < [0.8, 0.1, 0.3]).tolist(),
    }
    rows = [
        (group, *failures)
        for group, group_rows in groups.items()
        for failures in group_rows
    ]
    audit_df = audit_filter_orders(
        make_df(spark, "p string, a boolean, b boolean, c boolean", rows),
        dict(zip("abc", "abc")),
        "p",
    )

    actual = records(compute_order_costs(audit_df, costs), "part", "filter_order")

    expected = [
        sum(compute_row_cost(order, failures) for failures in group_rows)
        for group_rows in groups.values()
        for order in permutations("abc")
    ]
    assert [row["cost"] for row in actual] == expected
    assert [row["filter_order"] for row in actual if row["is_cheapest"]] == [
        "abc",
        "cba",
    ]


def test_loss_names_are_accepted_unless_they_collide_with_audit_columns(spark):
    df = make_df(spark, "fails boolean, dear boolean", [(True, True), (True, False)])
    (actual,) = records(
        audit_filter_orders(
            df, {"a": "fails"}, losses={"dear ones": "dear", "_mask": "false"}
        )
    )
    assert (actual["removed"], actual["dear ones"], actual["_mask"]) == (2, 1, 0)
    with pytest.raises(ValueError, match="named like columns"):
        audit_filter_orders(df, {"a": "fails"}, losses={"Removed": "dear"})


def test_each_filter_fails_just_past_its_threshold(spark):
    failures_by_text = {
        "a b c": {"is_short"},
        "a a\tb\x0bb": set(),
        "a a b b b": {"is_repetitive"},
        "A a b cdé😀": set(),
        "A a É cdé": {"is_shouting"},
        "a b c d <": set(),
        "a b c d|": {"has_symbols"},
    }
    rows = [*enumerate(failures_by_text), (7, None), (7, None), (8, ""), (None, "")]
    docs_df = with_conflicting_columns(documents(spark, rows), "is_copy", "_digest")
    actual = records(
        flag_quality_failures(
            docs_df, QualityThresholds(min_words=4, max_capital_percent=10)
        ),
        "doc_id",
    )
    edge_case_failures = [
        {"is_short"},
        {"is_short"},
        {"is_short", "is_copy"},
        {"is_short"},
    ]
    assert [{name for name in FAILURE_COLUMNS if row[name]} for row in actual] == [
        *failures_by_text.values(),
        *edge_case_failures,
    ]


def test_duplicate_labels_do_not_fan_out_rows(spark):
    labels_df = make_df(
        spark, LABELS, [(0, 1, None), (0, 0, 1), (1, None, 0), (None, 1, 1)]
    )
    actual = records(
        with_labels(
            with_conflicting_columns(documents(spark, ["a", "b", "c"]), "is_good"),
            labels_df,
        ),
        "doc_id",
    )
    assert [(row["is_good"], row["is_toxic"]) for row in actual] == [
        (True, True),
        (False, False),
        (False, False),
    ]


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.filter_interactions(spark, data_dir),
        run_sql(data_dir, sql.FILTER_INTERACTIONS),
    )


def test_job_matches_reference_sql_on_edge_cases_and_large_duplicate_group(
    spark, tune, tmp_path
):
    tune(GROUP_ROWS, 20)
    tune(BROADCAST_ROWS, 0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        random_text(100_000, 1),
        random_text(90, 2).upper() * 3,
        *[random_text(300, 0)] * 100,
    ]
    rows = [
        (50 - n, text, None, [None, "", "web"][n % 3]) for n, text in enumerate(texts)
    ]
    pq.write_table(make_arrow_table(DOCUMENTS, rows), tmp_path / "documents.parquet")
    pq.write_table(
        make_arrow_table(LABELS, [(n, n % 2, n % 3 or None) for n in range(70)]),
        tmp_path / "labels.parquet",
    )
    assert_same_rows(
        queries.filter_interactions(spark, str(tmp_path)),
        run_sql(tmp_path, sql.FILTER_INTERACTIONS),
    )


def test_empty_input_returns_no_rows_and_filter_ids_must_be_single_letters(spark):
    failures_df = flag_quality_failures(documents(spark, []))
    assert (
        audit_filter_orders(failures_df, dict(zip("AB", FAILURE_COLUMNS))).collect()
        == []
    )
    with pytest.raises(ValueError, match="single letter"):
        audit_filter_orders(failures_df, {"short": "is_short"})
