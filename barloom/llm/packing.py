"""Pack tokenized documents into as few training sequences as possible, splitting only oversized documents.

Spark aggregates the pieces into a length histogram, which :mod:`barloom.llm.packing_plan` turns into a packing plan.
Each piece is then ranked among pieces of the same length, and that rank alone determines its sequence and offset.
The packing is therefore global, even though each task only sees its own partition of the pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from barloom.functions.columns import add_columns, aggregate
from barloom.llm.arrays import to_binary_array, span_indices
from barloom.llm.packing_plan import Configuration, plan_sequences
from barloom.llm.prefix_sums import compute_running_totals
from barloom.llm.tables import drop_conflicting_columns
from barloom.llm.tokenizer import DocumentEncoder
from barloom.operators.ranking import add_global_row_number
from barloom.session import materialize, materialize_with_metrics

SEQUENCE_CAPACITY = 2048
# Includes the checksum to distinguish pieces of different texts that share a doc_id.
PIECE_KEY = ("doc_id", "start", "ids_crc32")

_SLOT_COLUMNS = (
    "_length",
    "_first_piece",
    "_n_pieces",
    "_per_sequence",
    "_first_sequence",
    "_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = SEQUENCE_CAPACITY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row's full ``text`` into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document that fits in one sequence yields one piece. A longer one yields a first piece of up to ``capacity``
    tokens, followed by full-length pieces. ``ids`` holds little-endian unsigned 32-bit integers, and ``ids_crc32`` is
    their checksum. A null text is treated as an empty document and encodes to just the end token. Every row counts as a
    document, even if its id is null or duplicated, and empty input produces empty output. Columns listed in ``carry``
    are passed through; other columns are dropped.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", *carry, "text")
    piece_schema = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    schema = StructType([*texts.drop("text").schema.toNullable(), *piece_schema])

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        remaining_rows = batch.drop_columns("text")
        for _, ids, offsets in encoder.encode(batch):
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_indices = span_indices(np.zeros_like(doc_lengths), n_pieces)
            starts = np.maximum(
                doc_lengths[doc_indices]
                - (n_pieces[doc_indices] - piece_indices) * capacity,
                0,
            )
            bounds = np.append(offsets[doc_indices] + starts, len(ids))
            columns = [
                piece_indices.astype(np.int32),
                starts,
                np.diff(bounds),
                to_binary_array(ids, bounds),
            ]
            yield pa.record_batch(
                [*remaining_rows.take(doc_indices).columns, *columns], schema.names
            )
            remaining_rows = remaining_rows[len(doc_lengths) :]

    pieces = texts.mapInArrow(
        lambda batches: chain.from_iterable(map(tokenize_batch, batches)), schema
    )
    return add_columns(pieces, ids_crc32="crc32(ids)")


def _build_slot_table(spark: SparkSession, plan: Counter[Configuration]) -> DataFrame:
    """Build one row per configuration and length, mapping a range of piece ranks to sequences and offsets."""
    slots = []
    n_assigned = Counter()
    first_sequence = 0
    for configuration, n_sequences in plan.items():
        offset = 0
        for length, count in Counter(configuration).items():
            slots.append(
                (
                    length,
                    n_assigned[length],
                    count * n_sequences,
                    count,
                    first_sequence,
                    offset,
                )
            )
            n_assigned[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    identity: Sequence[str] = PIECE_KEY,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, filling each sequence contiguously from offset 0.

    Every row is assigned exactly once and keeps its other columns; existing columns with these two names are replaced.
    Pieces of equal length are assigned in the hash order of the ``identity`` columns. Raises ``ValueError`` if a length
    is not between 1 and ``capacity``.
    """
    materialized = materialize(
        drop_conflicting_columns(pieces, "sequence_id", "offset")
    )
    ranked, counts = compute_running_totals(materialized, "length", identity, "1")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.limit(capacity + 1).collect():
        if length not in range(1, capacity + 1):
            raise ValueError(
                f"A piece of length {length} cannot be packed into sequences of {capacity}"
            )
        histogram[length] = count
    # Each configuration consumes a fixed fraction of some length, so this table grows logarithmically with the counts.
    slots = broadcast(_build_slot_table(pieces.sparkSession, plan_sequences(histogram)))
    rank_in_slot = "(_before - _first_piece)"
    packed = add_columns(
        ranked.join(
            slots,
            expr(f"length = _length AND {rank_in_slot} BETWEEN 0 AND _n_pieces - 1"),
        ),
        sequence_id=f"_first_sequence + {rank_in_slot} DIV _per_sequence",
        offset=f"_offset + {rank_in_slot} % _per_sequence * length",
    )
    return packed.select(*materialized.columns, "sequence_id", "offset")


def pack_pieces_in_order(
    pieces: DataFrame, position_col: str, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Like :func:`pack_pieces`, but number the sequences from 0 by the ``position_col`` of their longest piece.

    That column must order the documents and identify them uniquely. Most tokens therefore keep their order, while the
    shorter pieces are assigned at random and spread evenly among them. Token ids go through at most one shuffle.
    """
    materialized = materialize(
        drop_conflicting_columns(pieces, "sequence_id", "offset")
    )
    piece_key = [position_col, "piece"]
    packed = pack_pieces(materialized.select(*piece_key, "length"), capacity, piece_key)
    packed, n_sequences = materialize_with_metrics(
        packed, "count(IF(`offset` = 0, 1, NULL))"
    )
    longest_pieces = aggregate(
        packed,
        ["sequence_id"],
        lead=f"min(struct(-length AS room, {position_col}, piece))",
    )
    sequence_numbers = add_global_row_number(
        longest_pieces.select("sequence_id", "lead.*"),
        piece_key,
        "_number",
        n_sequences,
    )
    renumbered = packed.join(
        sequence_numbers.select("sequence_id", "_number"), "sequence_id"
    )
    assignments = renumbered.selectExpr(
        *piece_key, "_number - 1 AS sequence_id", "`offset`"
    )
    return materialized.join(assignments, piece_key).select(
        *materialized.columns, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    parts_expr = "sort_array(collect_list(struct(`offset`, doc_id, ids)))"
    return aggregate(
        packed, ["sequence_id"], n_tokens="sum(length)", parts=parts_expr
    ).selectExpr(
        "sequence_id",
        "n_tokens",
        "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
