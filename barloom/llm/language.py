"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or language in descending order of frequency. The
out-of-place distance from a text to a language sums the rank differences of the text's n-grams between the two
profiles, with the maximum penalty for missing n-grams. The language with the smallest distance is predicted.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate
from barloom.llm.arrays import (
    SLICE_BYTES,
    to_struct_array,
    sizes_to_offsets,
    span_indices,
    make_text_udf,
    iter_text_slices,
)
from barloom.llm.tables import drop_conflicting_columns
from barloom.session import materialize, materialize_with_metrics

UNDETERMINED = "und"
# Maximum number of n-grams in a language profile and in a text profile.
LANGUAGE_GRAMS = 1000
TEXT_GRAMS = 400
# Approximate number of language profiles sent to each task at once. More languages require extra passes over the texts.
LANGUAGES_PER_PASS = 2000

_BOUNDARY = ord(" ")
_CODE_BITS = sys.maxunicode.bit_length()
_PASSAGE = re.compile(rf"(?s).{{1,{SLICE_BYTES}}}\S*")


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 1-, 2- and 3-grams of a text as packed integers in ascending order, and their counts.

    N-grams are extracted from lowercased runs of letters, each padded with a space on both sides. Very long texts are
    processed in passages split at whitespace, so no n-gram spans two passages.
    """
    if len(text) <= SLICE_BYTES:
        return _count_passage_ngrams(text)
    ngrams, counts = map(
        np.concatenate,
        zip(*(_count_passage_ngrams(match[0]) for match in _PASSAGE.finditer(text))),
    )
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)


def _count_passage_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    keep_mask = is_letter | np.append(True, is_letter[:-1])
    codes = np.where(is_letter, characters.view("<u4"), _BOUNDARY)[keep_mask]
    is_letter = is_letter[keep_mask]
    bigrams = codes[:-1].astype(np.int64) << _CODE_BITS | codes[1:]
    trigrams = (bigrams[:-1] << _CODE_BITS | codes[2:])[is_letter[1:-1]]
    ngrams = np.concatenate(
        [np.sort(codes[is_letter]), np.sort(bigrams), np.sort(trigrams)]
    )
    starts = np.flatnonzero(np.diff(ngrams, prepend=0))
    return ngrams[starts], np.diff(starts, append=len(ngrams))


def fit_language_profiles(labelled: DataFrame) -> DataFrame:
    """Build profiles from the full ``text`` of each row, returning ``lang``, ``gram`` and a zero-based ``rank``.

    Rows with a null ``lang`` or no letters are ignored. Frequency ties are broken by n-gram length, shortest first,
    then by code point.
    """

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    ngrams, counts = count_ngrams(" ".join(texts.to_pylist()))
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    texts = labelled.filter("lang IS NOT NULL").select("lang", "text")
    counts = aggregate(
        texts.mapInArrow(count_batch_ngrams, "lang string, gram bigint, n bigint"),
        ["lang", "gram"],
        n="sum(n)",
    )
    ranked = add_columns(
        counts, place="row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram)"
    )
    return ranked.filter(f"place <= {LANGUAGE_GRAMS}").selectExpr(
        "lang", "gram", "place - 1 AS rank"
    )


@dataclass(frozen=True)
class _ProfileIndex:
    """Inverted index from n-gram to its rank in each language, in compressed sparse row (CSR) layout.

    For ``grams[g]``, the slice ``bounds[g]:bounds[g + 1]`` selects its language indices in ``owners`` and the
    corresponding ``ranks``.
    """

    languages: list[str]
    grams: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    @classmethod
    def load(cls, profiles: DataFrame) -> _ProfileIndex:
        table = profiles.toArrow().sort_by("gram")
        languages = table["lang"].unique().sort()
        ngrams, counts = np.unique(table["gram"].to_numpy(), return_counts=True)
        entries = pc.index_in(table["lang"], languages).to_numpy(), table[
            "rank"
        ].to_numpy().astype(np.int16)
        return cls(
            languages.to_pylist(),
            np.append(ngrams, np.iinfo(np.int64).max),
            sizes_to_offsets(counts),
            *entries,
        )

    def nearest(self, text: str) -> tuple[str | None, float, float]:
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return None, 0.0, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:TEXT_GRAMS]]
        indices = np.searchsorted(self.grams, profile)
        matched_ranks = np.flatnonzero(self.grams[indices] == profile)
        starts = self.bounds[indices[matched_ranks]]
        ends = self.bounds[indices[matched_ranks] + 1]
        entries = span_indices(starts, ends - starts)
        # Each n-gram found in a language's profile scores the missing-n-gram penalty minus its out-of-place distance.
        ngram_scores = LANGUAGE_GRAMS - np.abs(
            self.ranks[entries] - np.repeat(matched_ranks, ends - starts)
        )
        scores = np.bincount(
            self.owners[entries], ngram_scores, len(self.languages) + 1
        ) / (LANGUAGE_GRAMS * len(profile))
        return (
            self.languages[scores.argmax()],
            scores.max(),
            np.partition(scores, -2)[-2],
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        languages, scores, second_scores = zip(*map(self.nearest, texts.to_pylist()))
        return to_struct_array(
            lang=pa.array(languages, pa.string()),
            score=pa.array(scores),
            second=pa.array(second_scores),
        )


_BETTER_GUESS = """struct(
    CASE WHEN _new.score > _guess.score THEN _new.lang WHEN _new.score < _guess.score THEN _guess.lang
        ELSE least(_new.lang, _guess.lang) END AS lang,
    greatest(_new.score, _guess.score) AS score,
    greatest(least(_new.score, _guess.score), _new.second, _guess.second) AS second)"""


def identify_languages(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``second_score``, ``lang_pred`` and ``score`` to every row, including duplicates, using its full ``text``.

    Predictions depend on no other column. The score is 1 if all of the text's n-grams have the same rank in the
    language profile, and 0 if none appear in it. ``second_score`` is the score of the runner-up language. Ties go to
    the language that sorts first. Texts that are null or have no letters get ``und`` with score 0, as do all texts if
    ``profiles`` is empty. Any number of languages is supported.

    Existing columns with the output names are replaced, and columns starting with an underscore are dropped. Empty
    input returns an empty result.
    """
    profiles, n_languages = materialize_with_metrics(
        profiles, "count(IF(rank = 0, 1, NULL))"
    )
    df = drop_conflicting_columns(docs, "second_score", "lang_pred", "score")
    n_passes = 1 + n_languages // LANGUAGES_PER_PASS
    for pass_number in range(n_passes):
        profile_index = _ProfileIndex.load(
            profiles.filter(f"pmod(xxhash64(lang), {n_passes}) = {pass_number}")
        )
        prediction = make_text_udf(
            profile_index.identify, "lang string, score double, second double"
        )("text")
        df = (materialize(df) if pass_number else df).withColumn("_new", prediction)
        df = add_columns(df, _guess=_BETTER_GUESS if pass_number else "_new").drop(
            "_new"
        )
    lang_pred = f"coalesce(_guess.lang, '{UNDETERMINED}')"
    return add_columns(
        df, second_score="_guess.second", lang_pred=lang_pred, score="_guess.score"
    ).drop("_guess")


def estimate_unknown_threshold(
    predictions: DataFrame, max_loss: float = 0.005
) -> float:
    """Estimate the score below which a text's language is treated as unknown, using the correctly predicted rows.

    For these rows, ``second_score`` is the score they would get if their language were held out. The threshold is the
    midpoint of the medians of the two scores, capped so that at most a ``max_loss`` fraction of them fall below it.
    """
    # Rounding limits the number of distinct scores, so exact percentiles use bounded memory.
    rounded = predictions.filter("lang = lang_pred").selectExpr(
        *(
            f"floor(1000 * {name}) / 1000 AS {name}"
            for name in ("score", "second_score")
        )
    )
    threshold = f"least((median(score) + median(second_score)) / 2, percentile(score, {max_loss}))"
    return rounded.selectExpr(f"coalesce({threshold}, 0)").first()[0]
