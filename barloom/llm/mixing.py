"""Interleave sources in target proportions using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Block ``j`` (zero-based) of a
source with weight ``w`` is released at slot ``floor(j / w)`` and has its deadline at slot ``ceil((j + 1) / w)``.
Assigning slots to released blocks earliest-deadline-first meets every deadline, so after any number of slots every
source is less than one block away from its target share. A document that overlaps several blocks is emitted as one
span per block; when documents must stay whole, each is scheduled with its first span.

Weights are not rounded. Slots are assigned in a separate narrow table of blocks, and each document is mapped to its
block with a prefix sum, which avoids a sequential pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import add_columns, aggregate
from barloom.llm.deadlines import assign_slots
from barloom.llm.prefix_sums import compute_running_totals
from barloom.llm.tables import drop_conflicting_columns
from barloom.operators.skew import broadcast_or_salted_join
from barloom.session import materialize, materialize_with_metrics

# Key of the fallback weight, shared by all sources without an explicit weight and by documents with a null source.
OTHER_SOURCES = None
TEXT_SIZE = "length(text)"
# Roughly the number of characters in one training sequence.
BLOCK_SIZE = 8192

_SCHEDULE_COLUMNS = ("release", "deadline", "slot", "selected")
_OUTPUT_COLUMNS = (
    "span_start",
    "span_length",
    "block",
    "block_offset",
    *_SCHEDULE_COLUMNS,
)
# Times this close to an integer slot snap to it, so that floating-point error does not widen a block's window.
_TOLERANCE = 1e-6
# The blocks of a large source are generated in batches of this size to distribute them across tasks.
_BLOCKS_PER_RUN = 50_000

# Per-source weights, as a mapping or a DataFrame with ``source`` and ``weight`` columns.
Weights = Mapping[str | None, float] | DataFrame


def _clamp_size(size: str) -> str:
    return f"greatest(bigint({size}), 1)"


def compute_tempered_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    untempered_share: float = 0.1,
    size: str = TEXT_SIZE,
) -> DataFrame:
    """Compute weights that downsample large sources and can be met without repeating any document.

    The smallest sources, which together make up ``untempered_share`` of the corpus, are used in full. Above that
    cutoff, a source's weight scales with its size raised to ``exponent``. Returns one row of ``source`` and ``weight``
    per source; documents with a null source count as a single source, :data:`OTHER_SOURCES`.
    """
    source_sizes = aggregate(docs, ["source"], size=f"sum({_clamp_size(size)})")
    source_sizes, total_size = materialize_with_metrics(
        source_sizes, "coalesce(sum(size), 0)"
    )
    # The unpartitioned window only covers distinct sizes, of which there are fewer than sqrt(2 * total_size).
    totals_by_size = aggregate(source_sizes, ["size"], amount="sum(size)")
    cumulative = add_columns(totals_by_size, so_far="sum(amount) OVER (ORDER BY size)")
    cutoff = (
        cumulative.filter(f"so_far >= {untempered_share * total_size}D")
        .selectExpr("coalesce(min(size), 1)")
        .first()[0]
    )
    quotas = add_columns(
        source_sizes, quota=f"least(size, {cutoff} * pow(size / {cutoff}, {exponent}D))"
    )
    quota_sum = quotas.selectExpr("coalesce(sum(quota), 1)").first()[0]
    return quotas.selectExpr("source", f"quota / {quota_sum}D AS weight")


def _build_weight_table(spark: SparkSession, weights: Weights) -> tuple[DataFrame, int]:
    """Return a table of ``_source``, ``_weight`` and ``_stream`` (empty for the fallback weight), and its row count."""
    if isinstance(weights, Mapping):
        columns = [
            pa.array(list(weights), pa.string()),
            pa.array(map(float, weights.values()), pa.float64()),
        ]
        weights = spark.createDataFrame(pa.table(columns, ["source", "weight"]))
    source_weights = aggregate(
        weights, ["source"], _weight="IF(count(*) = 1, max(double(weight)), NULL)"
    )
    weight_table, n_weights, n_valid = materialize_with_metrics(
        source_weights.selectExpr(
            "source AS _source", "_weight", "coalesce('=' || source, '') AS _stream"
        ),
        "count(*)",
        "count(IF(_weight >= 0 AND _weight < double('inf'), 1, NULL))",
    )
    if n_valid < n_weights:
        raise ValueError("The weights must be finite, not negative, and one per source")
    return weight_table, n_weights


def _build_block_deadlines(streams: DataFrame, block_size: int) -> DataFrame:
    """Split each stream's ``_total`` into blocks and derive ``release``, ``deadline`` and ``selected`` from its weight."""
    streams, weight_sum, min_size_per_weight, max_blocks_per_weight = (
        materialize_with_metrics(
            add_columns(streams, _last=f"(_total - 1) DIV {block_size}"),
            "coalesce(sum(_weight), 0)",
            "coalesce(min(_total / _weight), 0)",
            "coalesce(max((_last + 1) / _weight), 0)",
        )
    )
    if weight_sum * max_blocks_per_weight >= 2**62:
        raise ValueError("The weights are too far apart for 64-bit slot numbers")
    batches = add_columns(
        streams, _first=f"explode(sequence(0L, _last, {_BLOCKS_PER_RUN}L))"
    ).repartition("_stream", "_first")
    blocks = add_columns(
        batches,
        _block=f"explode(sequence(_first, least(_first + {_BLOCKS_PER_RUN - 1}, _last)))",
    )
    return blocks.selectExpr(
        "_stream",
        "_block",
        f"floor(_block * ({weight_sum}D / _weight) + {_TOLERANCE}D) AS release",
        f"ceil((_block + 1) * ({weight_sum}D / _weight) - {_TOLERANCE}D) AS deadline",
        f"_block * {block_size} < greatest(rint(_weight * {min_size_per_weight}D), 1) AS selected",
    )


def schedule_spans(
    docs: DataFrame,
    weights: Weights,
    size: str = TEXT_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the mixture schedule, with one row per document and block.

    ``weights`` gives each ``source``'s target share, as measured by the SQL expression ``size``. Each row places
    ``span_length`` units of a document, starting at ``span_start``, at ``block_offset`` in a ``block`` of its source.
    Every block except a source's last is therefore exactly full, regardless of text length. Each block has a
    ``release``, a ``deadline`` and a ``slot``, where ``release <= slot < deadline``. The mixture is as large as possible
    without exceeding any source's data, and blocks that start within their source's share of it are ``selected``.
    Every weighted source is thus included, even if its weight is so low that its slot follows some unselected ones.

    Empty input produces empty output. A null or empty text has size 1. Weights for sources with no documents are
    ignored. Documents without a positive weight get no slot and are not selected. Duplicate rows are scheduled like
    any others. Existing columns with the same names as the output columns are replaced.
    """
    weight_table, n_weights = _build_weight_table(docs.sparkSession, weights)
    sized = add_columns(
        drop_conflicting_columns(docs, *_OUTPUT_COLUMNS),
        _source="source",
        _amount=_clamp_size(size),
    )
    joined = broadcast_or_salted_join(
        sized, weight_table.drop("_weight"), n_weights, ["_source"], ["doc_id"], "left"
    )
    with_stream = add_columns(joined, _stream="coalesce(_stream, '')").drop("_source")
    with_offsets, totals = compute_running_totals(
        with_stream, "_stream", ["doc_id", "_amount"], "_amount"
    )

    deadlines = _build_block_deadlines(
        totals.join(weight_table.filter("_weight > 0"), "_stream"), block_size
    )
    blocks, n_blocks = materialize_with_metrics(deadlines, "count(*)")
    slots = materialize(
        assign_slots(blocks, n_blocks).select("_stream", "_block", *_SCHEDULE_COLUMNS)
    )
    block_expr = f"explode(sequence(_before DIV {block_size}, (_before + _amount - 1) DIV {block_size}))"
    start = f"greatest(_before, _block * {block_size})"
    end = f"least(_before + _amount, (_block + 1) * {block_size})"
    spans = add_columns(
        add_columns(with_offsets, _block=block_expr),
        span_start=f"{start} - _before",
        span_length=f"{end} - {start}",
        block="_block",
        block_offset=f"{start} % {block_size}",
    )
    scheduled = broadcast_or_salted_join(
        spans, slots, n_blocks, ["_stream", "_block"], ["block_offset"], "left"
    )
    return drop_conflicting_columns(
        add_columns(scheduled, selected="coalesce(selected, false)")
    )


def schedule_documents(
    docs: DataFrame,
    weights: Weights,
    size: str = TEXT_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Like :func:`schedule_spans`, but return only the row for each document's first span.

    Emitting a document whole puts its source ahead of the block schedule by less than the document's size.
    """
    return (
        schedule_spans(docs, weights, size, block_size)
        .filter("span_start = 0")
        .drop("span_start", "span_length")
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    size: str = TEXT_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the rows selected by :func:`schedule_documents`, sorted in mixture order."""
    return (
        schedule_documents(docs, weights, size, block_size)
        .filter("selected")
        .orderBy("slot", "block_offset")
        .drop(*_OUTPUT_COLUMNS)
    )
