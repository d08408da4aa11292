"""Verify that chat formatting is lossless by parsing the formatted conversations and hashing the result."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns
from barloom.llm.chat import ChatTemplate, format_conversations


def audit_round_trip(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the turns with :func:`format_conversations`, including malformed rows, and parse each conversation back.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256``, the hash of every role and text, each followed
    by a newline; ``loss_chars`` and ``loss_sha256``, the length and hash of the unescaped text covered by the loss
    mask; and ``formatted_chars``.
    """
    formatted_df = format_conversations(turns_df, template)
    parsed_df = add_columns(
        formatted_df,
        turns=template.parse(),
        trained=f"array_join({template.trained_texts()}, '')",
    )
    parts_df = add_columns(
        parsed_df,
        n_turns="bigint(size(turns))",
        said=r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')",
        formatted_chars="bigint(length(formatted))",
    ).drop("formatted", "loss_mask", "turns")
    single_part_df = parts_df.filter("n_parts = 1").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(said, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )
    multi_part_df = (
        parts_df.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.union(
        multi_part_df.mapInArrow(_hash_sorted_parts, single_part_df.schema.toNullable())
    )


def _hash_sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's sorted parts incrementally, since partial SHA-256 digests cannot be merged."""
    for conv_id, parts in groupby(
        (part for batch in batches for part in batch.to_pylist()), itemgetter("conv_id")
    ):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(part["said"].encode())
            loss_hash.update(part["trained"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["trained"])
            formatted_chars += part["formatted_chars"]
        turn_stats = {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
        }
        loss_stats = {"loss_chars": loss_chars, "loss_sha256": loss_hash.hexdigest()}
        yield pa.RecordBatch.from_pylist(
            [turn_stats | loss_stats | {"formatted_chars": formatted_chars}]
        )
