"""Five common document filters, evaluated independently so that their overlap can be audited."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate
from barloom.llm.arrays import (
    TextSegments,
    to_struct_array,
    sizes_to_offsets,
    make_text_udf,
)
from barloom.operators.skew import broadcast_or_salted_join
from barloom.session import materialize, materialize_with_metrics

FAILURE_COLUMNS = ("is_short", "is_repetitive", "is_shouting", "has_symbols", "is_copy")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet. Capitals are ``A`` to ``Z``, as a percentage of code points; ``symbols`` is a regex."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 2
    symbols: str = "[#$%&*|]"

    def judge(self, texts: pa.Array) -> pa.StructArray:
        words = TextSegments.words(texts)
        n_words = words.per_text()
        vocab_size = max(len(words.distinct), 1)
        text_word_keys = np.sort(words.owners * vocab_size + words.codes)
        n_distinct = np.bincount(
            text_word_keys[np.diff(text_word_keys, prepend=-1) > 0] // vocab_size,
            minlength=len(texts),
        )
        text_bytes = np.frombuffer(
            b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8
        )
        capital_positions = np.flatnonzero(
            (text_bytes >= ord("A")) & (text_bytes <= ord("Z"))
        )
        n_capitals = np.diff(
            np.searchsorted(
                capital_positions, sizes_to_offsets(pc.binary_length(texts).to_numpy())
            )
        )
        return to_struct_array(
            is_short=n_words < self.min_words,
            is_repetitive=100 * n_distinct < self.min_distinct_percent * n_words,
            is_shouting=100 * n_capitals
            > self.max_capital_percent
            * pc.utf8_length(texts).to_numpy().astype(np.int64),
            has_symbols=pc.match_substring_regex(texts, self.symbols),
        )


def flag_quality_failures(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, the ``carry`` columns, and the :data:`FAILURE_COLUMNS` for its full ``text``.

    Words are split on ASCII whitespace and are case-sensitive. ``is_copy`` is true if a row with a smaller id has the
    same text, so rows that share an id are not copies of each other, and a row with a null id is never a copy. A null
    text is treated as empty. Texts are read once and never shuffled. Other columns are dropped, and empty input
    produces empty output.
    """
    flagged = docs.select("doc_id", *carry, "text").withColumn(
        "_failed",
        make_text_udf(
            thresholds.judge,
            ", ".join(f"{name} boolean" for name in FAILURE_COLUMNS[:-1]),
        )("text"),
    )
    digest_expr = "unhex(sha2(coalesce(text, ''), 256)) AS _digest"
    hashed = materialize(flagged.selectExpr("doc_id", *carry, "_failed.*", digest_expr))
    id_ranges = aggregate(
        hashed, ["_digest"], _first="min(doc_id)", _last="max(doc_id)"
    )
    duplicate_digests, n_duplicate_digests = materialize_with_metrics(
        id_ranges.filter("_first < _last").drop("_last"), "count(*)"
    )
    joined = broadcast_or_salted_join(
        hashed, duplicate_digests, n_duplicate_digests, ["_digest"], ["doc_id"], "left"
    )
    return add_columns(joined, is_copy="(doc_id > _first) IS TRUE").select(
        "doc_id", *carry, *FAILURE_COLUMNS
    )


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_good`` and ``is_toxic``, true if any label for the ``doc_id`` has ``quality`` or ``toxic`` 1, respectively."""
    flag_conditions = {"is_good": "quality = 1", "is_toxic": "toxic = 1"}
    positive_labels = labels.filter(" OR ".join(flag_conditions.values()))
    doc_flags = aggregate(
        positive_labels,
        ["doc_id"],
        **{
            name: f"bool_or({condition})" for name, condition in flag_conditions.items()
        },
    )
    return (
        df.drop(*flag_conditions)
        .join(doc_flags, "doc_id", "left")
        .fillna(False, list(flag_conditions))
    )
