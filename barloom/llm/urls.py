"""URL filtering with explicit allow/block rules, falling back to boosted trees on lexical features.

Uses only built-in SQL functions. Classification is a single pass over the URLs with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from barloom.functions.columns import add_columns, aggregate, comma_join, literal
from barloom.llm.boosting import BoostedTrees
from barloom.llm.tables import drop_conflicting_columns
from barloom.operators.skew import broadcast_or_salted_join
from barloom.session import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Boilerplate to strip: script, style, nav and footer elements with their content, comments, and all other tags.
_MARKUP_PATTERN = (
    r"(?is)<(script|style|nav|footer)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
)
# A page is low quality if its text is short, repetitive, or has too many symbols or exclamation marks.
_IS_LOW_QUALITY = """size(_words) < 50 OR 100 * size(array_distinct(_words)) < 25 * size(_words)
    OR 10 * regexp_count(_text, '[#*$%|!]') > size(_words)"""

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "block_probability")
# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_SUFFIX_SMOOTHING = 20


def _count(column: str, characters: str) -> str:
    return f"(length({column}) - length(translate({column}, '{characters}', '')))"


def _entropy(column: str) -> str:
    """Return a SQL expression for the Shannon entropy of a string column, in bits per character."""
    frequency_expr = f"1 - length(replace({column}, c, '')) / length({column})"
    frequencies_expr = f"transform(array_remove(array_distinct(split({column}, '')), ''), c -> {frequency_expr})"
    return f"aggregate({frequencies_expr}, 0D, (bits, share) -> bits - share * log2(share))"


LEXICAL_FEATURES = {
    "_url_length": "length(_url)",
    "_host_length": "length(host)",
    "_path_length": "length(path)",
    "_host_depth": _count("host", "."),
    "_path_depth": _count("path", "/"),
    "_host_hyphens": _count("host", "-"),
    "_digit_ratio": f"{_count('_url', '0123456789')} / greatest(length(_url), 1)",
    "_host_digit_ratio": f"{_count('host', '0123456789')} / greatest(length(host), 1)",
    "_entropy": _entropy("_url"),
    "_host_entropy": _entropy("host"),
    "_n_parameters": f"IF(_query = '', 0, {_count('_query', '&')} + 1)",
    "_query_length": "length(_query)",
}
SUFFIX_FEATURES = ("_suffix_block_rate", "_suffix_share")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def fits(self) -> str:
        return f"endswith('.' || host, {literal('.' + self.host)}) AND startswith(path, {literal(self.path)})"


def split_urls(df: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` (ASCII-lowercased) and ``path``. Both are empty if it is null or lacks ``://``."""
    host, path, query = (
        f"regexp_extract(coalesce(url, ''), {literal(_URL_PARTS_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    host = f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')"
    parsed_df = add_columns(
        drop_conflicting_columns(df, *_OUTPUT_COLUMNS),
        host=host,
        path=path,
        _query=query,
        _url="coalesce(url, '')",
    )
    return add_columns(
        parsed_df, _suffix="substring_index(substring_index(host, '.', -1), ':', 1)"
    )


def label_by_content(pages_df: DataFrame) -> DataFrame:
    """Bootstrap labels for unlabelled URLs: set ``blocked`` if the text of the full ``html`` is low quality.

    The URL itself is not used. Null ``html`` gives a null label, and an existing ``blocked`` column is replaced.
    """
    text_df = add_columns(
        drop_conflicting_columns(pages_df, "blocked"),
        _text=f"regexp_replace(html, {literal(_MARKUP_PATTERN)}, ' ')",
    )
    words_df = add_columns(text_df, _words=r"regexp_extract_all(_text, r'\S+', 0)")
    return drop_conflicting_columns(
        add_columns(words_df, blocked=f"IF(html IS NULL, NULL, {_IS_LOW_QUALITY})")
    )


@dataclass(frozen=True)
class UrlFeatures:
    """Extracts lexical features and adds top-level suffix statistics computed from all labelled URLs."""

    suffixes: DataFrame
    n_suffixes: int
    n_labelled: int
    block_rate: float

    @classmethod
    def learn(cls, labelled_df: DataFrame) -> UrlFeatures:
        counts_df = aggregate(
            split_urls(labelled_df),
            ["_suffix"],
            n="count(*)",
            n_blocked="count_if(blocked)",
        )
        counts_df, n_suffixes, n_labelled, block_rate = materialize_with_metrics(
            counts_df,
            "count(*)",
            "coalesce(sum(n), 0)",
            "coalesce(sum(n_blocked) / sum(n), 0)",
        )
        smoothed_rate_expr = f"(n_blocked + {_SUFFIX_SMOOTHING * block_rate}D) / (n + {_SUFFIX_SMOOTHING})"
        suffixes_df = counts_df.selectExpr(
            "_suffix", smoothed_rate_expr, f"n / {n_labelled}"
        ).toDF("_suffix", *SUFFIX_FEATURES)
        return cls(suffixes_df, n_suffixes, n_labelled, block_rate)

    def add_to(self, df: DataFrame) -> DataFrame:
        joined_df = broadcast_or_salted_join(
            split_urls(df), self.suffixes, self.n_suffixes, ["_suffix"], ["url"], "left"
        )
        suffix_defaults = dict(zip(SUFFIX_FEATURES, (self.block_rate, 0.0)))
        return add_columns(joined_df.fillna(suffix_defaults), **LEXICAL_FEATURES)


@dataclass(frozen=True)
class UrlFilter:
    """A trained URL filter. ``probability`` is the tree ensemble compiled to a SQL expression."""

    features: UrlFeatures
    probability: str

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 200_000,
        trees: BoostedTrees = BoostedTrees(),
    ) -> UrlFilter:
        """Train on ``url`` and the boolean label ``blocked``, ignoring rows where either is null.

        Suffix statistics use all remaining rows. The trees are fitted on a deterministic sample of at most
        ``max_examples`` distinct rows.
        """
        labelled_df = labelled_df.select("url", "blocked").dropna()
        features = UrlFeatures.learn(labelled_df)
        candidates_df = labelled_df.filter(
            f"pmod(xxhash64(url), {max(features.n_labelled, 1)}) < {max_examples}"
        ).distinct()
        sample_df = (
            candidates_df.orderBy(xxhash64("url"), "url", "blocked")
            .limit(max_examples)
            .repartition("url")
        )
        feature_cols = [*LEXICAL_FEATURES, *SUFFIX_FEATURES]
        training_df = materialize(
            features.add_to(sample_df).select(*feature_cols, "blocked")
        )
        return cls(features, trees.fit(training_df, feature_cols, "blocked"))

    def judge(
        self, df: DataFrame, rules: Sequence[UrlRule] = (), block_threshold: float = 0.5
    ) -> DataFrame:
        """Classify each ``url``, adding ``host``, ``path``, ``block_probability``, ``rule`` and ``verdict``.

        The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, ``rule`` is
        null and the URL is blocked when its probability exceeds ``block_threshold``; a filter trained on empty data
        therefore allows it. Null URLs are treated as empty. Existing columns with the output names are replaced.
        """
        sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
        match_exprs = [
            f"IF({rule.fits}, array({literal(rule.name)}, '{rule.verdict}'), NULL)"
            for rule in sorted_rules
        ]
        scored_df = add_columns(
            self.features.add_to(df),
            block_probability=self.probability,
            _match=f"coalesce({comma_join([*match_exprs, 'CAST(NULL AS array<string>)'])})",
        )
        model_verdict_expr = (
            f"IF(block_probability > {block_threshold}, '{BLOCK}', '{ALLOW}')"
        )
        return drop_conflicting_columns(
            add_columns(
                scored_df,
                rule="_match[0]",
                verdict=f"coalesce(_match[1], {model_verdict_expr})",
            )
        )
