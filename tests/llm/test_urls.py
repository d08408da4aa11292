"""Tests for URL rules, URL features and the gradient-boosted trees. All URLs are synthetic."""

import re
import zlib
from math import log2

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.boosting import BoostedTrees
from barloom.llm.urls import UrlFeatures, UrlFilter, label_by_content
from tests.helpers import column, make_df, records
from tests.llm.helpers import (
    assert_runs_no_python,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def labelled_urls(spark, seed, count=1500):
    """Generate URLs, labelled as blocked for digits in the host, many query parameters, or an ``.invalid`` suffix with a deep path."""
    rng, rows = np.random.default_rng(seed), []
    for word in random_text(count, seed).split():
        digits = rng.choice(["", "8472"], p=[0.85, 0.15])
        suffix = rng.choice(["example", "test", "invalid"])
        depth = rng.integers(1, 6)
        n_parameters = rng.integers(6)
        url = f"https://{word}{digits}.{suffix}{'/dir' * depth}?{'&'.join(['k=v'] * n_parameters)}"
        rows.append(
            (
                url,
                bool(digits or n_parameters > 4 or (suffix == "invalid" and depth > 3)),
            )
        )
    return make_df(spark, LABELLED_URL_SCHEMA, rows)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://NET/?x": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "://Ü.Example.NET/en/a#b?c": (
            "Ü.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.com?u=http://example.com/de/": (
            "example.com",
            "",
            None,
            "allow",
        ),
        "http://a.org:80/fr/": ("a.org:80", "/fr/", None, "allow"),
        "x://example.com/de/\n"
        + "y"
        * 200_000: (
            "example.com",
            "/de/\n" + "y" * 200_000,
            "example.com/de/",
            "block",
        ),
    }
    pages = with_conflicting_columns(
        make_df(spark, "url string", zip([*expected, *expected])), "host", "verdict"
    )
    results = records(
        UrlFilter.train(make_df(spark, LABELLED_URL_SCHEMA, [])).judge(
            pages, queries.URL_RULES
        )
    )
    assert len(results) == 2 * len(expected)
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in results
    } == expected


def test_features_match_hand_computed_values(spark):
    features = UrlFeatures.learn(
        make_df(
            spark,
            LABELLED_URL_SCHEMA,
            [("x://a.b", True), ("x://c.b", True), *[("x://d", False)] * 2],
        )
    )
    known, unknown = records(
        features.add_to(
            make_df(spark, "url string", [("x://1-1.b:8/p/?a&b#&",), ("y",)])
        ),
        "url",
    )
    feature_columns = (
        "_url_length",
        "_host_depth",
        "_path_depth",
        "_host_hyphens",
        "_n_parameters",
        "_digit_ratio",
    )
    assert [known[name] for name in feature_columns] == [20, 1, 2, 1, 2, 0.15]
    assert known["_host_entropy"] == pytest.approx(log2(7) - 2 / 7)
    assert (known["_suffix_block_rate"], known["_suffix_share"]) == (12 / 22, 0.5)
    assert (
        unknown["_suffix_block_rate"],
        unknown["_suffix_share"],
        unknown["_entropy"],
    ) == (0.5, 0, 0)


def test_model_trained_on_sample_classifies_unseen_urls(spark):
    model = UrlFilter.train(
        labelled_urls(spark, 0), max_examples=1000, trees=BoostedTrees(n_trees=8)
    )
    predictions = records(model.judge(labelled_urls(spark, 1)))
    assert (
        np.mean([(row["verdict"] == "block") == row["blocked"] for row in predictions])
        > 0.98
    )


@pytest.mark.parametrize(
    "blocked, verdict", [(True, "block"), (False, "allow"), (None, "allow")]
)
def test_single_class_labels_give_constant_verdict(spark, blocked, verdict):
    labelled_df = make_df(
        spark, LABELLED_URL_SCHEMA, [("x://a", blocked), (None, True)]
    )
    model = UrlFilter.train(labelled_df)
    assert {row.verdict for row in model.judge(labelled_df).collect()} == {verdict}
    assert model.judge(labelled_df.limit(0)).count() == 0


def test_boosted_trees_match_reference_implementation(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (400, 3))
    labels = (
        rng.random(400)
        < 0.1 + 0.5 * (features[:, 0] > 1) * (features[:, 1] > 0) + 0.1 * features[:, 2]
    )
    log_odds = np.full(400, np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5)))

    def compute_leaf_weight(mask):
        return -(probabilities - labels)[mask].sum() / (
            (probabilities * (1 - probabilities))[mask].sum() + 1
        )

    def score_leaves(*leaves):
        return sum(
            -(probabilities - labels)[mask].sum() * compute_leaf_weight(mask) / 2
            for mask in leaves
        )

    def grow_tree(mask, depth):
        splits = [
            (mask & (values <= threshold), mask & (values > threshold))
            for values in features.T
            for threshold in range(3)
        ]
        best_split = max(splits, key=lambda split: score_leaves(*split))
        is_leaf = depth == 0 or score_leaves(*best_split) - score_leaves(mask) <= 0.5
        return (
            mask * compute_leaf_weight(mask) / 2
            if is_leaf
            else sum(grow_tree(child_mask, depth - 1) for child_mask in best_split)
        )

    for _ in range(3):
        probabilities = 1 / (1 + np.exp(-log_odds))
        log_odds += grow_tree(np.ones(400, bool), 2)

    train_df = make_df(
        spark,
        "n int, a int, b int, c int, y boolean",
        zip(range(400), *features.T, labels),
    )
    probability_expr = BoostedTrees(n_trees=3, depth=2).fit(
        train_df, ["a", "b", "c"], "y"
    )
    predictions = column(train_df.selectExpr("n", f"{probability_expr} AS p"), "p", "n")
    assert predictions == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_labels_depend_on_page_content_not_url(spark):
    expected = {
        f"<p>{random_text(60, 0)}</p>": False,
        f"<SCRIPT>{random_text(60, 0)}</script><!-- {random_text(60, 1)} --><p>few words": True,
        f"<p>{random_text(10, 0)} </p>" * 10: True,
        random_text(60, 0).replace(" ", "!! "): True,
        "<" * 100_000: True,
        None: None,
    }
    pages = make_df(
        spark,
        "i int, url string, html string",
        [(n, "x://casino", html) for n, html in enumerate(expected)],
    )
    assert column(
        label_by_content(with_conflicting_columns(pages, "blocked")), "blocked", "i"
    ) == list(expected.values())


def test_query_classifies_every_page_without_python_udfs(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_runs_no_python(verdicts_df)
    pages = sorted(
        read_sample_rows(data_dir, "pages"), key=lambda page: page["page_id"]
    )
    for page, row in zip(pages, records(verdicts_df, "page_id"), strict=True):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        model_verdict = "block" if row["block_probability"] > 0.5 else "allow"
        assert (row["host"], row["path"], row["held_out"]) == (
            host,
            path,
            zlib.crc32(host.encode()) % 4 == 0,
        )
        assert (row["rule"], row["verdict"]) == (
            (rule.name, rule.verdict) if rule else (None, model_verdict)
        )
