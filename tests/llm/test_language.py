"""Tests for language identification, using held-out accuracy and a reference n-gram implementation."""

import zlib
from collections import Counter
from itertools import groupby

import pytest

from barloom.llm import language, queries
from barloom.llm.language import (
    LANGUAGE_GRAMS,
    TEXT_GRAMS,
    identify_languages,
    fit_language_profiles,
)
from tests.helpers import records
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

# Synthetic training texts.
TEXT_BY_LANGUAGE = {
    "de": "Über die Straße läuft ein Hund, und die Kinder schauen ihm nach.",
    "en": "The dog runs over the street, and the children watch it go.",
    "ru": "Собака бежит через улицу, и дети смотрят ей вслед.",
    "xx": random_text(3000, 0),
}


def reference_profile(text, size):
    words = [
        f" {''.join(chars)} "
        for is_letter, chars in groupby((text or "").lower(), str.isalpha)
        if is_letter
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def reference_detect_language(text):
    if not (profile := reference_profile(text, TEXT_GRAMS)):
        return "und", 0
    distances = {}
    for lang, sample in TEXT_BY_LANGUAGE.items():
        ranks = {
            ngram: rank
            for rank, ngram in enumerate(reference_profile(sample, LANGUAGE_GRAMS))
        }
        distances[lang] = sum(
            abs(ranks[ngram] - rank) if ngram in ranks else LANGUAGE_GRAMS
            for rank, ngram in enumerate(profile)
        )
    best_lang = min(distances, key=distances.get)
    return best_lang, pytest.approx(
        1 - distances[best_lang] / (LANGUAGE_GRAMS * len(profile))
    )


def test_predictions_match_reference_on_edge_case_and_very_long_texts(spark):
    rows = [(1, text, lang) for lang, text in TEXT_BY_LANGUAGE.items()] + [
        (2, None, "en"),
        (3, "12", "fr"),
        (4, "zzz", None),
    ]
    german_after_english = (
        f"{TEXT_BY_LANGUAGE['en']} " * 100 + f"{TEXT_BY_LANGUAGE['de']} " * 20_000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "123 ?!",
        "漢字",
        "die Hunde",
        "THE CHILD",
        "улица",
        "улица",
        german_after_english,
    ]
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, texts), "score"),
        fit_language_profiles(documents(spark, rows)),
    )
    predictions = [
        (row["lang_pred"], row["score"]) for row in records(result_df, "doc_id")
    ]
    assert predictions == [reference_detect_language(text) for text in texts]
    assert [lang for lang, _ in predictions[-5:]] == ["de", "en", "ru", "ru", "de"]


def test_held_out_documents_are_identified(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir, "documents")
    }
    predictions = records(queries.language_predictions(spark, data_dir), "doc_id")
    assert [row["held_out"] for row in predictions] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in sorted(labels)
    ]
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= row["score"] <= 1 for row in predictions
    )


@pytest.mark.parametrize("per_pass", [language.LANGUAGES_PER_PASS, 400])
def test_identifies_1000_languages_regardless_of_pass_count(
    spark, monkeypatch, per_pass
):
    monkeypatch.setattr(language, "LANGUAGES_PER_PASS", per_pass)
    # The synthetic languages come in pairs with identical text, so every prediction is a tie.
    docs_df = documents(
        spark,
        [(n, random_text(3, n // 2), f"l{n:04}") for n in range(1000)]
        + [(1000, "1"), (1001, "漢")],
    )
    actual = records(
        identify_languages(docs_df, fit_language_profiles(docs_df)), "doc_id"
    )
    expected = [(f"l{n // 2 * 2:04}", 1, 1) for n in range(1000)] + [
        ("und", 0, 0),
        ("l0000", 0, 0),
    ]
    assert [
        (row["lang_pred"], row["score"], row["second_score"]) for row in actual
    ] == expected


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_language_profiles(documents(spark, []))
    assert identify_languages(documents(spark, ["words"]), profiles).first()[-2:] == (
        "und",
        0,
    )
    assert identify_languages(documents(spark, []), profiles).count() == 0
