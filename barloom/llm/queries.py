"""Predefined corpus jobs. Each applies one operator, with its production settings, to a full input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import add_columns
from barloom.llm import (
    chat,
    chat_audit,
    embeddings,
    filter_audit,
    language,
    licenses,
    merkle,
    minhash,
    mixing,
    packing,
    quality,
    text_filters,
    token_counts,
    token_files,
    urls,
)
from barloom.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from barloom.llm.tokenizer import DocumentEncoder
from barloom.session import materialize, new_work_folder
from barloom.sources.tables import read_table

URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with the same label and cosine similarity >= 0.93, and flag the first vector in each cluster."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    return embeddings.find_near_duplicate_vectors(
        vectors, embeddings.VectorDedupConfig(threshold=0.93)
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, its failed rules, and the verdicts for the document and its source."""
    metrics_df = quality.add_text_metrics(read_table(spark, data_dir, DOCUMENTS))
    verdicts = quality.judge(
        materialize(metrics_df.select("doc_id", "source", *quality.METRIC_COLUMNS))
    )
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return verdicts.select(
        "doc_id",
        *base_columns,
        "failed_rules",
        "source",
        "host_failure_rate",
        "host_blocked",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as flat token files, and read back each document's position, length and checksum."""
    output_dir = new_work_folder(spark, "tokens")
    encoder = DocumentEncoder(spark, "word_bpe_49k.json", end_id=2)
    token_files.write_token_files(
        read_table(spark, data_dir, DOCUMENTS), encoder, output_dir
    )
    return add_columns(
        token_files.read_token_files(spark, output_dir), ids_crc32="crc32(ids)"
    ).drop("ids")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses and notices that each document matches or contains, and their strictest terms."""
    return licenses.scan_licenses(
        read_table(spark, data_dir, DOCUMENTS), licenses.load_license_catalogue(spark)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document span a slot in a fair interleaving of the sources, weighted by the square root of their size."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    doc_sizes = materialize(
        docs.selectExpr(
            "doc_id", "source", "bigint(coalesce(length(text), 0)) AS n_chars"
        )
    )
    return mixing.schedule_spans(
        doc_sizes,
        mixing.compute_tempered_weights(doc_sizes, size="n_chars"),
        size="n_chars",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to a tree model that predicts poor content from the URL.

    Pages from a quarter of the hosts are ``held_out`` from training; ``is_poor`` is each page's content-based label.
    """
    labelled = materialize(
        urls.label_by_content(read_table(spark, data_dir, PAGES)).drop("html")
    )
    pages = add_columns(
        urls.split_urls(labelled), held_out="crc32(host) % 4 = 0"
    ).select(*labelled.columns, "held_out")
    verdicts = urls.UrlFilter.train(pages.filter("NOT held_out")).judge(
        pages, URL_RULES
    )
    output_columns = (
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
        "held_out",
        "blocked AS is_poor",
    )
    return verdicts.selectExpr(*output_columns)


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.8 on 4-word shingles, and flag the first document in each cluster."""
    method = minhash.MinHash(shingle_words=4, threshold=0.8)
    return minhash.find_near_duplicates(read_table(spark, data_dir, DOCUMENTS), method)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with the default chat template, along with the spans to train on."""
    return chat.format_conversations(read_table(spark, data_dir, CONVERSATIONS))


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each formatted conversation and return digests of its turns and of the text under the loss mask."""
    return chat_audit.audit_round_trip(read_table(spark, data_dir, CONVERSATIONS))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 BPE tokens, and return each piece's sequence, offset and checksum."""
    encoder = DocumentEncoder(spark, "byte_bpe_50k.json", end_id=0)
    pieces = packing.tokenize_into_pieces(
        read_table(spark, data_dir, DOCUMENTS), encoder
    )
    return packing.pack_pieces(pieces.drop("ids"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles fitted on three quarters of the corpus; the rest is ``held_out``."""
    is_held_out = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
    docs = add_columns(read_table(spark, data_dir, DOCUMENTS), held_out=is_held_out)
    profiles = language.fit_language_profiles(docs.filter("NOT held_out"))
    return language.identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus's Merkle manifest, then re-read every document and verify its inclusion proof against the root."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return merkle.audit_copy(docs, docs)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and word-level BPE tokens, and flag documents longer than 2,048 tokens."""
    counter = token_counts.TokenCounter(spark, "word_bpe_49k.json")
    counts = counter.count(read_table(spark, data_dir, DOCUMENTS), limit=2048)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit", "n_whole")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source, what each of five filters removes at each step of all 120 orderings, and its unique failures."""
    failures = text_filters.flag_quality_failures(
        read_table(spark, data_dir, DOCUMENTS), carry=["source"]
    )
    labelled = text_filters.with_labels(failures, read_table(spark, data_dir, LABELS))
    loss_conditions = {"good_lost": "is_good", "toxic_lost": "is_toxic"}
    return filter_audit.audit_filter_orders(
        labelled,
        dict(zip("ABCDE", text_filters.FAILURE_COLUMNS)),
        "source",
        loss_conditions,
    )
