"""Corpus table specs, and shared helpers for handling duplicate rows, row order and conflicting columns."""

from __future__ import annotations

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate
from barloom.operators.ranking import last_per_key
from barloom.operators.skew import broadcast_or_salted_join
from barloom.schemas import TableSpec
from barloom.session import materialize, materialize_with_metrics

DOCUMENTS = TableSpec(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    ("doc_id",),
)
LABELS = TableSpec("labels", "doc_id bigint, quality bigint, toxic bigint", ("doc_id",))
PAGES = TableSpec("pages", "page_id bigint, url string, html string", ("page_id",))
CONVERSATIONS = TableSpec(
    "conversations",
    "conv_id bigint, turn bigint, role string, text string",
    ("conv_id", "turn"),
)
EMBEDDINGS = TableSpec(
    "embeddings", "vec_id bigint, embedding array<double>, label bigint", ("vec_id",)
)


def drop_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Drop the columns that an operator is about to add, and any with reserved (underscore-prefixed) names."""
    return df.drop(*output_cols, *(name for name in df.columns if name.startswith("_")))


def with_position(df: DataFrame) -> DataFrame:
    """Add a ``position`` column that sorts rows in write order, even though Spark reads files in order of size."""
    if df.inputFiles():
        with suppress(AnalysisException):
            return add_columns(
                df, position="_metadata.file_path || lpad(_metadata.row_index, 19, '0')"
            )
    return add_columns(df, position="lpad(monotonically_increasing_id(), 19, '0')")


def deduplicate_by_id(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Drop rows with a null ``key``, and keep the last row per key according to ``order_by``.

    Duplicates are detected from the key column alone, so a table without duplicates is not shuffled.
    """
    df = drop_conflicting_columns(df).filter(f"{key} IS NOT NULL")
    duplicate_keys, n_duplicate_keys = materialize_with_metrics(
        aggregate(df, [key], _n="count(*)").filter("_n > 1").select(key), "count(*)"
    )
    if not n_duplicate_keys:
        return df
    unique_df, duplicates_df = (
        broadcast_or_salted_join(
            df, duplicate_keys, n_duplicate_keys, [key], order_by, how
        )
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(
        materialize(last_per_key(duplicates_df, [key], order_by))
    )
