"""Document-level and host-level quality filtering.

Each document is checked against a set of rules. Failures are then counted per host, and each host's failure rate is
shrunk towards the mean of all hosts using a beta prior fitted to them. A mostly low-quality host is therefore blocked
entirely, including its documents that pass the rules, while a small host is not blocked because of one bad page.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate, comma_join, literal
from barloom.llm.arrays import TextSegments, to_struct_array, make_text_udf
from barloom.llm.tables import drop_conflicting_columns
from barloom.operators.skew import broadcast_or_salted_join
from barloom.session import materialize_with_metrics

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SYMBOL_PATTERN = "[#*$%&|<>]"

# SQL predicates on the metric columns that are true when a document fails. The base rules always apply.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
}
EXTRA_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}
# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 4.0, 1000.0

_VERDICT_COLUMNS = (
    "base_failed",
    "failed_rules",
    "host_failure_rate",
    "host_blocked",
    "kept",
)


def _renumbered(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode the keys as consecutive integers, in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _repeated_trigram_mask(words: TextSegments) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    codes = words.codes
    text_indices = words.owners
    n_distinct = len(words.distinct)
    bigram_ids = _renumbered(
        (text_indices[:-2] * n_distinct + codes[:-2]) * n_distinct + codes[1:-1]
    )
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_ids = _renumbered((bigram_ids * n_distinct + codes[2:])[starts])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(codes), bool)
    mask[repeated_starts] = mask[repeated_starts + 1] = mask[repeated_starts + 2] = True
    return mask


def _measures(texts: pa.Array) -> pa.StructArray:
    words = TextSegments.words(texts)
    lines = TextSegments.lines(texts)
    is_duplicate_line = np.ones(len(lines.codes), bool)
    is_duplicate_line[
        np.unique(lines.owners * len(lines.distinct) + lines.codes, return_index=True)[
            1
        ]
    ] = False
    return to_struct_array(
        n_words=words.per_text(),
        word_chars=words.per_text(
            pc.utf8_length(words.distinct).to_numpy()[words.codes]
        ),
        n_symbols=words.per_text(
            pc.count_substring_regex(words.distinct, SYMBOL_PATTERN).to_numpy()[
                words.codes
            ]
        ),
        n_dup_lines=lines.per_text(is_duplicate_line),
        n_repeat_words=words.per_text(_repeated_trigram_mask(words)),
        n_lines=lines.per_text(),
    )


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the :data:`METRIC_COLUMNS` for each full ``text``, replacing existing columns with those names.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the matches of :data:`SYMBOL_PATTERN`. ``n_lines``
    counts lines with at least one word, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts the words in repeated trigrams, including the first occurrence. All metrics are zero for a null text.
    """
    metrics = make_text_udf(
        _measures, comma_join(f"{name} bigint" for name in METRIC_COLUMNS)
    )("text")
    return (
        drop_conflicting_columns(docs, *METRIC_COLUMNS)
        .withColumn("_measures", metrics)
        .select("*", "_measures.*")
        .drop("_measures")
    )


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, given by its ``mean`` and ``weight`` (effective sample size in documents)."""

    mean: float
    weight: float

    @classmethod
    def from_moments(cls, mean: float | None, mean_square: float | None) -> BetaPrior:
        """Fit by the method of moments. The weight is maximal if hosts vary no more than sampling noise explains."""
        mean = mean or 0.0
        variance = (mean_square or 0.0) - mean**2
        weight = mean * (1 - mean) / variance - 1 if variance > 0 else MAX_PRIOR_WEIGHT
        return cls(mean, min(max(weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT))

    def shrink(self, n_failed: str, n_docs: str) -> str:
        """Return a SQL expression for the posterior mean of a host's failure rate."""
        return (
            f"({n_failed} + {self.mean * self.weight}D) / ({n_docs} + {self.weight}D)"
        )


def judge(
    metrics_df: DataFrame,
    host_expr: str = "source",
    rules: Mapping[str, str] = EXTRA_RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Add quality verdicts to the output of :func:`add_text_metrics`, which is scanned twice.

    ``host_expr`` is a SQL expression for the host. ``base_failed`` and ``failed_rules`` report which rules a document
    fails. ``host_blocked`` is true if the smoothed ``host_failure_rate`` exceeds both ``max_failure_rate`` and the mean
    rate across hosts. A document is ``kept`` if it passes every rule and its host is not blocked. A document with a null
    host has a null rate and is evaluated on the rules alone. Every row is counted and returned, including duplicates.
    Existing columns with the same names as the verdict columns are replaced.
    """
    rule_name_exprs = comma_join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in {**rules, **BASE_RULES}.items()
    )
    checked = add_columns(
        drop_conflicting_columns(metrics_df, *_VERDICT_COLUMNS),
        _host=host_expr,
        base_failed=" OR ".join(BASE_RULES.values()),
        failed_rules=f"concat_ws(',', {rule_name_exprs})",
    )
    host_counts = aggregate(
        checked.filter("_host IS NOT NULL"),
        ["_host"],
        n="count(*)",
        bad="count_if(failed_rules != '')",
    )
    # Weight hosts equally so that a very large one cannot dominate the prior. The probability that two of a host's
    # documents both fail estimates its squared rate without the bias that sampling noise would add.
    hosts, n_hosts, *moments = materialize_with_metrics(
        host_counts,
        "count(*)",
        "avg(bad / n)",
        "avg(bad / n * try_divide(bad - 1, n - 1))",
    )
    prior = BetaPrior.from_moments(*moments)
    smoothed_rate = prior.shrink("bad", "n")
    is_blocked = f"{smoothed_rate} > {max_failure_rate} AND bad / n > {prior.mean}D"
    host_verdicts = hosts.selectExpr(
        "_host",
        f"{smoothed_rate} AS host_failure_rate",
        f"{is_blocked} AS host_blocked",
    )
    joined = broadcast_or_salted_join(
        checked, host_verdicts, n_hosts, ["_host"], ["doc_id"], "left"
    )
    flagged = add_columns(joined, host_blocked="coalesce(host_blocked, false)").drop(
        "_host"
    )
    return add_columns(flagged, kept="failed_rules = '' AND NOT host_blocked")
