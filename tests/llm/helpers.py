"""Synthetic documents and naive reference implementations of the operators."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from barloom.llm.tables import DOCUMENTS
from tests.helpers import make_df, physical_plan

# Synthetic edge cases: texts with no words, unusual whitespace or special characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a\u00a0b \x1c c\x00d",
    "İ ẞ 😀 e\u0301\n\n\n  漢字 ",
    "\\ <|endoftext|>",
]


def random_text(n_words, seed):
    """Generate a text of random six-letter words, which are unlikely to repeat."""
    letters = np.random.default_rng(seed).integers(
        ord("a"), ord("z") + 1, (n_words, 6), np.uint8
    )
    return " ".join(word.tobytes().decode() for word in letters)


def documents(spark, texts):
    """Build a documents DataFrame from row tuples or bare texts, which get their index as ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS, rows)


def with_conflicting_columns(df, *names):
    """Add the named columns, plus some that collide with the operators' internal column names."""
    internal_cols = [
        "id",
        "n",
        "bucket",
        "_salt",
        "_size",
        "_host",
        "_bucket",
        "_before",
        "_url",
    ]
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in [*internal_cols, *names])
    )


def read_sample_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def reference_token_ids(tokenizer_file, texts, end_id):
    """Tokenize each text in a single call, without chunking, and append ``end_id``."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / tokenizer_file)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def reference_components(nodes, edges):
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def assert_runs_no_python(df):
    assert not any(
        keyword in physical_plan(df)
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
