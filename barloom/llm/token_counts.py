"""Exact token counting with a single-token fast path, for ``tokenizers``, SentencePiece and ``tiktoken`` files.

A tokenizer splits text into pre-tokens and applies merges within each one. Most pre-tokens in natural text are in the
vocabulary, but that does not guarantee they encode to one token, because the merges may take a different path. Each
vocabulary string is therefore encoded in isolation up front, and those that yield a single token are indexed. Tasks
count indexed pre-tokens with one set lookup and run the merges only for the rest.

Words of Latin, Greek or Cyrillic letters, with any trailing punctuation, are pre-tokenized with Arrow. All other
pieces are normalised and split by the tokenizer library, and then use the same fast path.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from barloom.functions.columns import add_columns
from barloom.llm.arrays import to_struct_array, sizes_to_offsets, make_text_udf
from barloom.llm.tables import drop_conflicting_columns
from barloom.llm.tokenizer import read_tokenizer, resolve_tokenizer_path
from barloom.llm.word_cuts import BOUNDARY_PUNCTUATION, WordSplitter

# Maximum entry count and key length for a worker's token count cache. Uncached strings are recomputed each time.
REMEMBERED_STRINGS = 1_000_000
REMEMBERED_LENGTH = 32

_SLICE_BYTES = 4 << 20
# Letters below this code point (Latin, Greek and Cyrillic) never compose with an adjacent letter.
_END_OF_ALPHABETS = 0x530

# Byte-level vocabularies map printable bytes to themselves and all other bytes to consecutive code points from 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_SPELLING = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_BYTES = {code_point: byte for byte, code_point in _SPELLING.items()}

# SentencePiece encodes a space as this marker. A word is a run of markers plus everything up to the next marker.
_MARK = "\u2581"
_MARKED_WORD = re.compile(f"{_MARK}+[^{_MARK}]*")

# Rank files do not specify a pre-tokenizer, so use the standard pattern for byte-level vocabularies.
RANK_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Guaranteed pre-token boundaries under that pattern: the start of whitespace, and between a letter and punctuation.
_SURE_CUT = re.compile(r"(?<=\S)(?=[ \n])|(?<=[A-Za-z])(?=[.,;:!?])")


def _to_byte_level(text: str) -> str:
    return text.encode().decode("latin-1").translate(_SPELLING)


@dataclass(frozen=True)
class SingleTokenIndex:
    """Precomputed lookup data for a tokenizer's single-token fast path.

    ``spelled`` holds the pre-tokens that encode to a single token, in their vocabulary representation, and ``texts``
    holds the same entries as plain text. ``letters`` holds the letters that Arrow normalises the same way as the
    tokenizer library and that never split a word.
    """

    spelled: frozenset[str]
    texts: list[str]
    letters: str

    @classmethod
    def prove(cls, tokenizer: Tokenizer, splitter: WordSplitter) -> SingleTokenIndex:
        model = tokenizer.model
        if getattr(model, "dropout", None):
            raise ValueError("A tokenizer with dropout has no fixed count")
        word_suffix = getattr(model, "end_of_word_suffix", None) or ""
        candidates = {
            entry.removesuffix(word_suffix)
            for entry in tokenizer.get_vocab(with_added_tokens=False)
        }
        single_tokens = frozenset(
            entry for entry in candidates if len(model.tokenize(entry)) == 1
        )
        if splitter.kinds is None:
            return cls(single_tokens, [], "")
        decoded = (
            entry.translate(_BYTES).encode("latin-1", "ignore").decode(errors="ignore")
            for entry in single_tokens
        )
        # Exclude the first character of each added token, so that any word containing one falls back to the library.
        added_first_chars = {
            token.content[0] for token in tokenizer.get_added_tokens_decoder().values()
        }
        letters = sorted(
            set(filter(str.isalpha, map(chr, range(_END_OF_ALPHABETS))))
            - added_first_chars
        )
        words = [f" a{letter}{letter}" for letter in letters]
        arrow_words = _normalise_pieces(pa.array(words), splitter).to_pylist()
        matches = (
            _pre_tokenize(tokenizer, word) == [_to_byte_level(arrow_word)]
            for word, arrow_word in zip(words, arrow_words)
        )
        texts = sorted(
            text for text in set(decoded) if _to_byte_level(text) in single_tokens
        )
        return cls(
            single_tokens,
            texts,
            "".join(letter for letter, is_plain in zip(letters, matches) if is_plain),
        )


def _normalise_pieces(pieces: pa.Array, splitter: WordSplitter) -> pa.Array:
    return (
        pc.utf8_lower(pc.ascii_ltrim(pieces, " \n"))
        if splitter.has_bare_words
        else pieces
    )


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    if tokenizer.normalizer:
        text = tokenizer.normalizer.normalize_str(text)
    return (
        [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        if tokenizer.pre_tokenizer
        else [text]
    )


class _MemoCache(dict):
    """Bounded memoization cache keyed by string. Never evicts, since frequent strings tend to be seen early."""

    def __init__(self, compute_fn: Callable[[str], object]):
        super().__init__()
        self._compute = compute_fn

    def __missing__(self, text: str) -> object:
        result = self._compute(text)
        if len(self) < REMEMBERED_STRINGS and len(text) <= REMEMBERED_LENGTH:
            self[text] = result
        return result

    def of_all(self, texts: pa.Array, dtype: np.dtype) -> np.ndarray:
        return np.fromiter(
            map(self.__getitem__, texts.to_numpy(zero_copy_only=False)),
            dtype,
            len(texts),
        )


class BatchTokenCounter:
    """In-process token counter. Results have one row per text: the token count and the number of fast-path hits."""

    def __init__(
        self, definition: str, splitter: WordSplitter, token_index: SingleTokenIndex
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._cuts = splitter
        self._whole = token_index
        self._whole_texts = pa.array(token_index.texts, pa.string())
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        self._merge = self._tokenizer.model.tokenize
        self._merged = _MemoCache(lambda text: len(self._merge(_to_byte_level(text))))
        self._others = _MemoCache(self._count_other)

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces, offsets = self._cuts.split(texts)
        encoded = pieces.dictionary_encode()
        codes = encoded.indices.to_numpy()
        cumulative_counts = [
            sizes_to_offsets(counts[codes])[offsets]
            for counts in self._count_pieces(encoded.dictionary).T
        ]
        return np.diff(cumulative_counts).T

    def _count_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Count tokens per piece. A plain piece is a word plus trailing punctuation, each one pre-token or empty."""
        words = pc.ascii_rtrim(pieces, BOUNDARY_PUNCTUATION)
        letters = self._whole.letters
        space_pattern = "[ \n]?" if self._cuts.has_bare_words else " ?"
        is_plain = np.zeros(len(pieces), bool)
        if letters:
            is_plain = pc.match_substring_regex(
                words, f"^({space_pattern}[{letters}]+)?$"
            ).to_numpy(zero_copy_only=False)
        punctuation = pc.utf8_ltrim(pieces.filter(is_plain), f" \n{letters}")
        counts = np.zeros((len(pieces), 2), np.int64)
        counts[is_plain] = self._count_plain(
            _normalise_pieces(words.filter(is_plain), self._cuts)
        ) + self._count_plain(punctuation)
        counts[~is_plain] = self._others.of_all(
            pieces.filter(~is_plain), np.dtype((np.int64, 2))
        )
        return counts

    def _count_plain(self, pre_tokens: pa.Array) -> np.ndarray:
        is_single_token = pc.is_in(pre_tokens, self._whole_texts).to_numpy(
            zero_copy_only=False
        )
        needs_merges = ~is_single_token & (pc.binary_length(pre_tokens).to_numpy() > 0)
        n_tokens = is_single_token.astype(np.int64)
        n_tokens[needs_merges] = self._merged.of_all(
            pre_tokens.filter(needs_merges), n_tokens.dtype
        )
        return np.column_stack([n_tokens, is_single_token])

    def _count_other(self, piece: str) -> tuple[int, int]:
        if not piece or self._holds_added_token(piece):
            return len(self._tokenizer.encode(piece, add_special_tokens=False)), 0
        pre_tokens = _pre_tokenize(self._tokenizer, piece)
        misses = [
            pre_token
            for pre_token in pre_tokens
            if pre_token not in self._whole.spelled
        ]
        n_hits = len(pre_tokens) - len(misses)
        return n_hits + sum(len(self._merge(pre_token)) for pre_token in misses), n_hits

    def _holds_added_token(self, piece: str) -> bool:
        normalise = (
            self._tokenizer.normalizer.normalize_str
            if self._tokenizer.normalizer
            else str
        )
        return any(
            (
                normalise(token.content) in normalise(piece)
                if token.normalized
                else token.content in piece
            )
            for token in self._added
        )


class SentencePieceCounter:
    """Like :class:`BatchTokenCounter`, for a SentencePiece model. Pre-tokens are words with their leading spaces."""

    def __init__(self, model_proto: bytes, single_tokens: frozenset[str]):
        self._processor = SentencePieceProcessor(model_proto=model_proto)
        self._whole = single_tokens
        # SentencePiece prepends a space marker to its input, so strip the word's first marker before encoding.
        self._merged = _MemoCache(lambda word: len(self._processor.encode(word[1:])))

    @staticmethod
    def prove(model_proto: bytes) -> frozenset[str]:
        """Return the pieces that encode to a single token, or an empty set if words cannot be encoded independently.

        Independent encoding requires that no piece spans a word boundary and that the model neither drops nor
        rewrites characters.
        """
        processor = SentencePieceProcessor(model_proto=model_proto)
        probe = " A  e\u0301\t\ufb01 "
        pieces = processor.id_to_piece(list(range(len(processor))))
        preserves_text = processor.normalize(probe) == f" {probe}".replace(" ", _MARK)
        if (
            not preserves_text
            or _MARK not in pieces
            or any(_MARK in piece.lstrip(_MARK) for piece in pieces)
        ):
            return frozenset()
        return frozenset(
            piece
            for piece in pieces
            if piece[0] == _MARK and len(processor.encode(piece[1:])) <= 1
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(self._count_text, texts.to_pylist()),
            np.dtype((np.int64, 2)),
            len(texts),
        )

    def _count_text(self, text: str) -> tuple[int, int]:
        if not self._whole:
            return len(self._processor.encode(text)), 0
        return _count_word_tokens(
            _MARKED_WORD.findall(self._processor.normalize(text)),
            self._whole,
            self._merged,
        )


class TiktokenCounter:
    """Like :class:`BatchTokenCounter`, for the ``ranks`` of a ``tiktoken`` file that uses :data:`RANK_PATTERN`.

    Texts are pre-split only at boundaries that hold for every Unicode version; the library does the remaining splits.
    """

    def __init__(
        self, ranks: dict[bytes, int], single_tokens: frozenset[str] = frozenset()
    ):
        self._encoding = Encoding(
            "ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._whole, self._merged = single_tokens, _MemoCache(
            lambda piece: len(self._encoding.encode_ordinary(piece))
        )

    @classmethod
    def prove(cls, ranks: dict[bytes, int]) -> frozenset[str]:
        """Return the vocabulary strings that encode to a single token, which excludes any that the pattern splits."""
        count_cache = cls(ranks)._merged
        return frozenset(
            text
            for token in ranks
            if count_cache[text := token.decode(errors="ignore")] == 1
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        counts = (
            _count_word_tokens(_SURE_CUT.split(text), self._whole, self._merged)
            for text in texts.to_pylist()
        )
        return np.fromiter(counts, np.dtype((np.int64, 2)), len(texts))


def _count_word_tokens(
    words: list[str], single_tokens: frozenset[str], count_cache: _MemoCache
) -> tuple[int, int]:
    misses = [word for word in words if word not in single_tokens]
    n_hits = len(words) - len(misses)
    return n_hits + sum(map(count_cache.__getitem__, misses)), n_hits


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file."""
    lines = filter(None, Path(resolve_tokenizer_path(path)).read_bytes().splitlines())
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_counter_factory(
    path: str,
) -> Callable[[], BatchTokenCounter | SentencePieceCounter | TiktokenCounter]:
    """Precompute a tokenizer file's single-token index and return a factory that builds its counter in any process."""
    if path.endswith(".tiktoken"):
        ranks = read_ranks(path)
        return partial(TiktokenCounter, ranks, TiktokenCounter.prove(ranks))
    if path.endswith(".model"):
        model_proto = Path(resolve_tokenizer_path(path)).read_bytes()
        return partial(
            SentencePieceCounter, model_proto, SentencePieceCounter.prove(model_proto)
        )
    tokenizer = read_tokenizer(path)
    splitter = WordSplitter.of(definition := tokenizer.to_str())
    return partial(
        BatchTokenCounter,
        definition,
        splitter,
        SingleTokenIndex.prove(tokenizer, splitter),
    )


class TokenCounter:
    """Counts document tokens on the executors. The broadcast size is bounded by the vocabulary size.

    ``path`` is a tokenizer file on the driver, either absolute or relative to ``$TOKENIZER_DIR``. A ``.model`` file is
    loaded with SentencePiece, and a ``.tiktoken`` file is loaded as ranks without special tokens.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Use cloudpickle: broadcasts use plain pickle, which would reference classes the executors may not have.
        pickled_factory = cloudpickle.dumps(build_counter_factory(path))
        # Workers reuse broadcast values across tasks, so this dict also caches each worker's counter.
        self._per_worker = spark.sparkContext.broadcast({"parts": pickled_factory})

    def count(self, docs: DataFrame, limit: int = 2048) -> DataFrame:
        """Add ``n_bytes``, ``n_tokens``, ``over_limit`` and ``n_whole`` (the number of tokens that skipped merging).

        Counts match the tokenizer library's for the full ``text``, without truncation or BOS/EOS tokens. Special token
        strings within a text follow the library's default handling. Null text is treated as empty and has zero tokens.
        Rows are counted independently with no shuffle, so duplicates are preserved and empty input gives empty output.
        Existing columns with the output names are replaced, and columns starting with an underscore are dropped.
        """
        state_broadcast = self._per_worker

        def count_texts(texts: pa.Array) -> pa.StructArray:
            worker_state = state_broadcast.value
            if "counter" not in worker_state:
                worker_state["counter"] = cloudpickle.loads(worker_state["parts"])()
            n_tokens, n_hits = worker_state["counter"].count(texts).T
            return to_struct_array(n_tokens=n_tokens, n_whole=n_hits)

        counts_col = make_text_udf(
            count_texts, "n_tokens bigint, n_whole bigint", _SLICE_BYTES
        )("text")
        return add_columns(
            drop_conflicting_columns(
                docs, "n_bytes", "n_tokens", "over_limit", "n_whole"
            ).withColumn("_counts", counts_col),
            n_bytes="bigint(coalesce(octet_length(text), 0))",
            n_tokens="_counts.n_tokens",
            over_limit=f"_counts.n_tokens > {limit}",
            n_whole="_counts.n_whole",
        ).drop("_counts")
