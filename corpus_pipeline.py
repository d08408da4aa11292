"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the folder of input tables. Its result is materialized
as Parquet, so losing an executor recomputes at most part of one stage. All but the last stage return the columns
of ``documents`` and drop any others. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import add_columns, string_literals
from barloom.llm import language, minhash, mixing, packing, quality
from barloom.llm.tables import DOCUMENTS, with_position
from barloom.llm.tokenizer import DocumentEncoder
from barloom.operators.skew import broadcast_if_small
from barloom.session import build_session, materialize, materialize_with_metrics
from barloom.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOKENIZER, END_ID = "byte_bpe_50k.json", 0

# Documents are scored once into a narrow table. This key joins the results back, even with null or duplicate ids.
_ROW_KEY = {
    "row_id": "coalesce(doc_id, 0)",
    "row_hash": "xxhash64(text, 0, lang, 1, source)",
}


def _join_stage_results(
    keyed_df: DataFrame, results_df: DataFrame, how: str
) -> DataFrame:
    return keyed_df.join(
        broadcast_if_small(
            *materialize_with_metrics(results_df.distinct(), "count(*)")
        ),
        [*_ROW_KEY],
        how,
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Sequence[str] = ()
) -> DataFrame:
    """Filter to ``languages`` (by default, all labels in the corpus) and set ``lang`` to the detected language.

    A document is dropped if its text is null or has no letters, or if the prediction does not match its label and
    scores below the unknown-language threshold. Texts are never truncated, and duplicate rows get the same result.
    If the corpus has no labels, all documents are kept.
    """
    keyed_df = add_columns(docs.select(*COLUMNS), **_ROW_KEY)
    profiles_df, n_grams = materialize_with_metrics(
        language.fit_language_profiles(keyed_df), "count(*)"
    )
    if not n_grams:
        return keyed_df.select(*COLUMNS)
    predictions_df = materialize(
        language.identify_languages(keyed_df, profiles_df).drop("text", "source")
    )
    is_known = f"score > 0 AND (lang <=> lang_pred OR score >= {language.estimate_unknown_threshold(predictions_df)})"
    is_allowed = f"lang_pred IN ({string_literals(languages)})" if languages else "true"
    changes_df = add_columns(
        predictions_df, is_kept=f"{is_known} AND {is_allowed}"
    ).filter("NOT (is_kept AND lang <=> lang_pred)")
    joined_df = _join_stage_results(
        keyed_df, changes_df.select(*_ROW_KEY, "is_kept", "lang_pred"), "left"
    )
    return add_columns(
        joined_df.filter("is_kept IS NOT FALSE"), lang="coalesce(lang_pred, lang)"
    ).select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and block any source in which most documents fail.

    Null and empty texts fail, and texts are never truncated. Duplicate rows are counted separately and get the same
    result. A null source is never blocked.
    """
    keyed_df = add_columns(docs.select(*COLUMNS), **_ROW_KEY)
    results_df = quality.judge(
        materialize(quality.add_text_metrics(keyed_df).drop("text", "lang"))
    )
    return _join_stage_results(
        keyed_df, results_df.filter("NOT kept").select(*_ROW_KEY), "left_anti"
    ).select(*COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose full texts share 80% of their 5-word shingles, keeping the smallest id.

    Output ids are unique, and rows with a null id are dropped. A text that is null or has no words is never treated
    as a near-duplicate.
    """
    return minhash.drop_near_duplicates(docs.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size, dropping the excess from large sources.

    Rows are returned in mixture order. A very long text is not split and belongs to the block where it starts. A null
    or empty text counts as one character, duplicate rows are counted separately, and null sources form one group.
    """
    docs = docs.select(*COLUMNS)
    return mixing.mix(docs, mixing.compute_tempered_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into 2,048-token sequences, numbered in input order.

    A null or empty text yields only the end token, and a long text is split into several chunks. Duplicate rows are
    packed separately.
    """
    ordered_df = with_position(docs.select("doc_id", "text"))
    chunks_df = packing.tokenize_into_pieces(
        ordered_df, DocumentEncoder(spark, TOKENIZER, END_ID), carry=["position"]
    )
    return packing.pack_pieces_in_order(chunks_df, "position").drop("position")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Returns one row per chunk of each retained document, with its token ids and sequence placement.
    ``packing.assemble_sequences`` turns these into one row per sequence.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, mix and pack a corpus."
    )
    parser.add_argument("folder", help="a folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new Parquet folder for the training sequences"
    )
    options = parser.parse_args()
    sequences = packing.assemble_sequences(run(build_session(), options.folder))
    sequences.orderBy("sequence_id").write.parquet(options.output)
