"""Tests for text metrics against a pure-Python reference, and for host blocking. All texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.quality import METRIC_COLUMNS, BetaPrior, judge, add_text_metrics
from barloom.session import BROADCAST_ROWS, GROUP_ROWS
from tests.helpers import records
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def reference_metrics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
    }


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    repetitive_texts = [
        "a b c",
        "a b c",
        "a a a a",
        "a b c d a b\nc",
        "x\n \nx\n \nx\r\n#<x>",
        f"{random_text(90_000, 0)}\n" * 2,
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts]
    metrics_df = add_text_metrics(
        with_conflicting_columns(documents(spark, texts), "n_words")
    )
    assert [
        {name: row[name] for name in METRIC_COLUMNS}
        for row in records(metrics_df, "doc_id")
    ] == [reference_metrics(text) for text in texts]


def test_query_computes_metrics_and_filters_low_quality_documents(spark, data_dir):
    results_by_id = {
        row["doc_id"]: row for row in records(queries.host_quality(spark, data_dir))
    }
    for document in read_sample_rows(data_dir, "documents"):
        row, expected = results_by_id[document["doc_id"]], reference_metrics(
            document["text"]
        )
        assert all(row[name] == expected[name] for name in METRIC_COLUMNS[:-1])
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
    for label in read_sample_rows(data_dir, "labels"):
        assert results_by_id[label["doc_id"]]["kept"] == (
            label["quality"] == 1 and not results_by_id[label["doc_id"]]["base_failed"]
        )


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_blocks_large_low_quality_host_but_not_host_with_few_samples(
    spark, tune, broadcast_rows
):
    tune(BROADCAST_ROWS, broadcast_rows)
    tune(GROUP_ROWS, 30)
    counts_by_host = {f"usual{n}": (2, 18) for n in range(20)} | {
        "farm": (180, 20),
        "unlucky": (2, 1),
        None: (90, 10),
    }
    texts = {"bad": "junk", "good": random_text(60, 0)}
    rows = [
        (7, texts[quality], None, host)
        for host, counts in counts_by_host.items()
        for quality, count in zip(texts, counts)
        for _ in range(count)
    ]
    results = records(
        judge(
            add_text_metrics(
                with_conflicting_columns(documents(spark, rows), "kept", "host_blocked")
            )
        )
    )

    assert len(results) == len(rows)
    kept_counts = Counter(row["source"] for row in results if row["kept"])
    assert kept_counts == {
        host: n_good for host, (_, n_good) in counts_by_host.items() if host != "farm"
    }
    rates = {row["source"]: row["host_failure_rate"] for row in results}
    assert (
        0.1 < rates["usual0"] < rates["unlucky"] < 0.5 < 0.85 < rates["farm"] < 0.9
        and rates[None] is None
    )


def test_recovers_beta_prior_from_moments():
    rates = np.random.default_rng(0).beta(2, 8, 200_000)
    prior = BetaPrior.from_moments(rates.mean(), (rates**2).mean())
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.02)


def test_empty_input_returns_no_rows(spark):
    assert judge(add_text_metrics(documents(spark, []))).count() == 0
