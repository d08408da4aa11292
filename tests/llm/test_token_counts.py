"""Tests for token counting against encoding each full text with the reference tokenizer."""

import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from barloom.llm import queries, token_counts
from barloom.llm.token_counts import (
    BatchTokenCounter,
    TiktokenCounter,
    TokenCounter,
    SingleTokenIndex,
    build_counter_factory,
    read_ranks,
)
from barloom.llm.tokenizer import read_tokenizer, resolve_tokenizer_path
from barloom.llm.word_cuts import WordSplitter
from tests.helpers import physical_plan, records
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
# Characters and strings that normalizers and pre-tokenizers treat differently.
SNIPPETS = [
    *"   \n\n\t\r\x1c\x85 　aZ1..,;!?'-<ΣİẞǅÅéЖª漢😀́",
    "'s",
    "'LL",
    "the",
    "The",
    "<|endoftext|>",
]


def make_counter(tokenizer):
    splitter = WordSplitter.of(tokenizer.to_str())
    return (
        BatchTokenCounter(
            tokenizer.to_str(), splitter, SingleTokenIndex.prove(tokenizer, splitter)
        ),
        tokenizer,
    )


@cache
def shipped(name):
    return make_counter(read_tokenizer(name))


def reference_token_counts(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def assert_counts_match(counter, tokenizer, texts):
    assert counter.count(pa.array(texts))[:, 0].tolist() == reference_token_counts(
        tokenizer, texts
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(SNIPPETS) | st.characters(codec="utf-8")).map("".join),
        min_size=5,
    )
)
def test_counts_match_full_text_encoding(name, texts):
    assert_counts_match(*shipped(name), texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_reference_for_every_character_handled_by_arrow(name):
    texts = [
        f"{letter} a{letter}. {letter}{letter}!? x{letter}\n{letter}"
        for letter in map(chr, range(0x600))
    ]
    assert_counts_match(*shipped(name), texts)


@cache
def sentence_pieces():
    return build_counter_factory(SENTENCEPIECE_MODEL)(), SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*SNIPPETS, "\u2581", "<s>", " " * 9])
        | st.characters(codec="utf-8")
    ).map("".join)
)
def test_sentencepiece_counts_match_full_text_encoding(text):
    counter, processor = sentence_pieces()
    assert counter.count(pa.array([text]))[0, 0] == len(processor.encode(text))


def test_sentencepiece_counter_runs_on_spark_and_uses_fast_path(spark, small_data_dir):
    texts = [
        "the cat sat",
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_sample_rows(small_data_dir, "documents")),
    ]
    _, processor = sentence_pieces()
    rows = records(
        TokenCounter(spark, SENTENCEPIECE_MODEL).count(documents(spark, texts)),
        "doc_id",
    )
    assert [row["n_tokens"] for row in rows] == [
        len(processor.encode(text or "")) for text in texts
    ]
    assert rows[0]["n_whole"] == 3


@cache
def ranked(name):
    encoding = Encoding(
        name,
        pat_str=token_counts.RANK_PATTERN,
        mergeable_ranks=read_ranks(name),
        special_tokens={},
    )
    return build_counter_factory(name)(), encoding


@pytest.mark.parametrize("name", RANK_FILES)
@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(SNIPPETS) | st.characters(codec="utf-8"), min_size=8).map(
        "".join
    )
)
def test_tiktoken_counts_match_full_text_encoding(name, text):
    counter, encoding = ranked(name)
    assert counter.count(pa.array([text]))[0, 0] == len(encoding.encode_ordinary(text))


def test_tiktoken_counter_on_spark_matches_equivalent_huggingface_tokenizer(
    spark, small_data_dir
):
    texts = [
        "the cat sat.",
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_sample_rows(small_data_dir, "documents")),
    ]
    tokenizer = read_tokenizer(TOKENIZER_FILES[1])
    tokenizer.encode_special_tokens = True
    rows = records(
        TokenCounter(spark, RANK_FILES[0]).count(documents(spark, texts)), "doc_id"
    )
    assert [row["n_tokens"] for row in rows] == reference_token_counts(
        tokenizer, texts
    ) and rows[0]["n_whole"] == 4


def test_tiktoken_entry_split_by_pattern_is_not_counted_as_single_token():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"a1": 257}
    assert TiktokenCounter(ranks, TiktokenCounter.prove(ranks)).count(
        pa.array(["ab", "a1"])
    ).tolist() == [[1, 1], [2, 0]]


def test_vocabulary_entry_unreachable_by_merges_is_not_counted_as_single_token():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", ".", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)

    single_token_index = SingleTokenIndex.prove(
        tokenizer, WordSplitter.of(tokenizer.to_str())
    )

    assert single_token_index.spelled == vocabulary.keys() - {"abc"}
    assert make_counter(tokenizer)[0].count(
        pa.array(["abc", "ab.", "abc.bc"])
    ).tolist() == [[2, 0], [2, 2], [4, 2]]


def test_merges_only_pre_tokens_missing_from_single_token_index():
    counter, tokenizer = make_counter(read_tokenizer(TOKENIZER_FILES[0]))
    merge_calls = []
    counter._merge = lambda pre_token: merge_calls.append(
        pre_token
    ) or tokenizer.model.tokenize(pre_token)
    counts = counter.count(pa.array(["The DOG, (a cat) and 12 Xqzzyx... it's xqzzyx!"]))
    assert merge_calls == ["xqzzyx"] and counts[0, 1] == 14


def test_supports_prefix_space_and_added_tokens_but_rejects_dropout():
    texts = ["", "One, two.\nThree", "a  [MASK] b, New York. new york"]
    prefix_space_config = json.loads(shipped(TOKENIZER_FILES[1])[1].to_str())
    prefix_space_config["pre_tokenizer"]["add_prefix_space"] = True
    extended_tokenizer = read_tokenizer(TOKENIZER_FILES[0])
    extended_tokenizer.add_tokens(
        [AddedToken("[MASK]", lstrip=True), AddedToken("New York", normalized=True)]
    )
    for tokenizer in (
        Tokenizer.from_str(json.dumps(prefix_space_config)),
        extended_tokenizer,
    ):
        assert_counts_match(*make_counter(tokenizer), texts)
    with pytest.raises(ValueError, match="dropout"):
        make_counter(Tokenizer(BPE({"a": 0}, [], dropout=0.5)))


def test_full_cache_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_STRINGS", 0)
    assert_counts_match(
        *shipped(TOKENIZER_FILES[0]), [random_text(50, 7), f"({random_text(50, 7)})"]
    )


def test_query_counts_every_document_without_shuffle(spark, small_data_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_sample_rows(small_data_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    result = queries.document_token_counts(spark, small_data_dir)
    counts = reference_token_counts(shipped(TOKENIZER_FILES[0])[1], texts)
    assert [
        (row["n_bytes"], row["n_tokens"], row["over_limit"])
        for row in records(result, "doc_id")
    ] == [
        (len((text or "").encode()), count, count > 2048)
        for text, count in zip(texts, counts)
    ]
    plan = physical_plan(result)
    assert "Exchange" not in plan and plan.count("of_texts(") == 1


def test_counts_edge_case_duplicate_and_long_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a b c", random_text(100, 0) * 1000]),
        (20, "a b"),
        (20, "a b"),
        (None, "a"),
    ]
    counter = TokenCounter(spark, TOKENIZER_FILES[0])

    actual = records(
        counter.count(
            with_conflicting_columns(documents(spark, rows), "n_tokens", "_counts"),
            limit=2,
        ),
        "doc_id",
    )

    expected = reference_token_counts(
        shipped(TOKENIZER_FILES[0])[1], [text for _, text in rows]
    )
    assert [(row["n_tokens"], row["over_limit"]) for row in actual] == [
        (count, count > 2) for count in expected
    ]
    assert (actual[0]["n_bytes"], actual[0]["bucket"]) == (0, "clash")
    assert counter.count(documents(spark, [])).collect() == []
