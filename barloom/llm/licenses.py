"""License detection by matching digests of normalized text.

Normalization removes differences in case, punctuation, whitespace, list numbering, copyright lines and equivalent
spellings. A normalized text matches a known license if and only if its SHA-256 digest is in the catalogue, so detection
is a hash join. To find licenses embedded in longer documents, the header comment and each complete paragraph and line
are looked up in addition to the full text. Everything runs in Spark SQL, and no text is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import (
    add_columns,
    aggregate,
    comma_join,
    literal,
    string_literals,
)
from barloom.llm.license_texts import (
    LICENSES,
    NOTICE_PREFIXES,
    LICENSE_CATEGORIES,
    iter_license_variants,
)
from barloom.operators.skew import broadcast_or_salted_join
from barloom.session import materialize_with_metrics

# Maps spelling variants that are equivalent in license text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "modelled": "modeled",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_COMMENT_CHAR = r"[ \t#*/;>%-]"
# Line wrapping can put the word "copyright" at the start of a line of license text. A copyright line must therefore
# have a year or symbol, or else start the text or follow a heading, a blank line or another copyright line.
_DATED_COPYRIGHT = r"copyright[ \t:]*+(?:\(c\)|[©<\[]|\d{4})|©|\(c\) *+\d{4}"
_NOTICE_BOUNDARY = (
    rf"(?<=\A|\A.{{0,80}}\r?\n|^{_COMMENT_CHAR}{{0,16}}(?:copyright.{{0,200}})?\r?\n)"
)
_UNDATED_COPYRIGHT = rf"(?={_COMMENT_CHAR}*+copyright\b){_NOTICE_BOUNDARY}"
# Capture "all rights reserved" so that it is preserved when the rest of the copyright line is stripped.
_COPYRIGHT_LINE = rf"(?:{_COMMENT_CHAR}*+(?:{_DATED_COPYRIGHT})|{_UNDATED_COPYRIGHT}).*?(?:(all rights reserved).*|$)"
_LIST_NUMBER = rf"{_COMMENT_CHAR}*+\(?\d[.)](?=[ \t])"
# Matches the header comment of a source file, after an optional shebang line.
_HEADER_COMMENT = r'\A(?:#!.*)?\s*+((?s:/\*.*?\*/|<!--.*?-->|""".*?""")|(?:[ \t]*+(?://|--|[#;%*]).*+\R?)++)'


def _normalize_lines(text_expr: str) -> str:
    """Return SQL that normalizes text to lowercase words separated by single spaces, preserving line breaks."""
    noise_pattern = literal(f"(?m)^(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})")
    cleaned_expr = f"replace(regexp_replace(lower(coalesce({text_expr}, '')), {noise_pattern}, '$1'), '&', ' and ')"
    return f"regexp_replace({cleaned_expr}, {literal(r'[^\p{L}\p{N}\n]+')}, ' ')"


def _with_digest(passages: DataFrame) -> DataFrame:
    """Replace each normalized ``passage`` with its ``digest``, which is null if the passage has no words."""
    unwrapped_expr = r"array_join(array_remove(transform(split(passage, '\n'), line -> trim(line)), ''), ' ')"
    with_words = add_columns(
        passages,
        words=rf"' ' || IF(contains(passage, '\n'), {unwrapped_expr}, trim(passage))",
    )
    respelled_expr = reduce(
        lambda expr, pair: f"replace({expr}, ' {pair[0]}', ' {pair[1]}')",
        EQUIVALENT_SPELLINGS.items(),
        "words",
    )
    # A single regex check is much cheaper than one replace per spelling variant, and most texts contain none.
    canonical_expr = f"IF(words RLIKE ' (?:{'|'.join(EQUIVALENT_SPELLINGS)})', {respelled_expr}, words)"
    return add_columns(
        with_words, digest=f"IF(words = ' ', NULL, sha2(ltrim({canonical_expr}), 256))"
    ).drop("passage", "words")


def load_license_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue with columns ``license``, ``terms`` and ``text``.

    If ``$LICENSE_DIR`` is set, its files are added with :func:`read_license_folder`. Executors must be able to read it.
    """

    def to_dataframe(rows: Iterable[tuple[str, str, str]]) -> DataFrame:
        structs = comma_join(f"struct({string_literals(row)})" for row in rows)
        return spark.range(1).selectExpr(
            f"inline(array({structs})) AS (license, terms, text)"
        )

    names = to_dataframe(
        (license_id, category, name)
        for license_id, (category, aliases) in LICENSES.items()
        for name in (license_id, *aliases)
    )
    with_prefixes = add_columns(
        names,
        opening=f"explode(array({string_literals(map(' '.join, product(*NOTICE_PREFIXES)))}))",
    )
    built_in = to_dataframe(iter_license_variants()).union(
        with_prefixes.selectExpr("license", "terms", "opening || ' ' || text")
    )
    license_dir = os.environ.get("LICENSE_DIR")
    return (
        built_in.union(read_license_folder(spark, license_dir))
        if license_dir
        else built_in
    )


def read_license_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue rows from text files named after their license, such as ``GPL-3.0.txt``.

    Licenses that are not in the built-in catalogue get ``unreviewed`` as their ``terms``.
    """
    license_id_expr = f"regexp_replace(_metadata.file_name, {literal(r'\.txt$')}, '')"
    category_entries = comma_join(
        string_literals([license_id, category])
        for license_id, (category, _) in LICENSES.items()
    )
    files = spark.read.text(path, wholetext=True).selectExpr(
        f"{license_id_expr} AS license", "value AS text"
    )
    return files.selectExpr(
        "license",
        f"coalesce(map({category_entries})[license], 'unreviewed') AS terms",
        "text",
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document's full ``text``, header comment, paragraphs and lines against a license catalogue.

    ``catalogue`` has the columns ``license``, ``terms`` and ``text``. Returns, per ``doc_id``: the ``digest`` of the
    full text, the ``whole_text_license`` it matches (or null), all ``licenses`` found (sorted and comma-separated, or
    empty), and their most restrictive ``terms`` (or null). Text that is null or has no words has no digest or license.
    Rows with the same ID and text are deduplicated, and a null ID is treated like any other ID. If several licenses
    have the same normalized text, the first by name is reported. Other columns are ignored.
    """
    entries = _with_digest(
        catalogue.selectExpr(
            "license", "terms", f"{_normalize_lines('text')} AS passage"
        )
    )
    by_digest = aggregate(entries, ["digest"], entry="min(struct(license, terms))")
    digests, n_digests = materialize_with_metrics(
        by_digest.select("digest", "entry.*"), "count(*)"
    )

    header_expr = _normalize_lines(f"regexp_extract(text, {literal(_HEADER_COMMENT)})")
    normalized = add_columns(
        docs.select("doc_id", "text"),
        version="xxhash64(text)",
        plain=_normalize_lines("text"),
    )
    paragraphs_expr = r"filter(split(plain, '\n[ \n]*\n'), part -> part != plain AND contains(part, '\n'))"
    passages_expr = (
        rf"concat(array(plain, {header_expr}), {paragraphs_expr}, split(plain, '\n'))"
    )
    passages = _with_digest(
        normalized.selectExpr(
            "doc_id", "version", f"posexplode({passages_expr}) AS (place, passage)"
        )
    )
    matched = broadcast_or_salted_join(
        passages, digests, n_digests, ["digest"], ["doc_id", "place"], "left"
    )
    return aggregate(
        matched.filter("place = 0 OR license IS NOT NULL"),
        ["doc_id", "version"],
        digest="max(IF(place = 0, digest, NULL))",
        whole_text_license="max(IF(place = 0, license, NULL))",
        licenses="array_join(sort_array(collect_set(license)), ',')",
        terms=f"max_by(terms, array_position(array({string_literals(LICENSE_CATEGORIES)}), terms))",
    ).drop("version")
