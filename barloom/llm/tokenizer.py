"""Text encoding with a ``tokenizers`` file, using a cache to encode each distinct word only once.

Byte-pair tokenizers split text into words before applying merges, so a text's token ids are the concatenation of its
words' token ids. Most words in a corpus are repeats, so each worker caches token ids per word and calls the library
only on cache misses. This is several times faster than encoding full texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barloom.llm.arrays import sizes_to_offsets, span_indices, iter_text_slices
from barloom.llm.word_cuts import WordSplitter

ID_TYPE = np.dtype("<u4")
# Per-worker cache limits, in words and bytes. Exceeding either evicts the newer half, which holds the rarer words.
MAX_WORDS = 2_000_000
MAX_WORD_BYTES = 32 << 20

_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(path: str) -> str:
    """Resolve a relative path against ``$TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)


def read_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. See :func:`resolve_tokenizer_path` for ``path``."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """A tokenizer with a per-word cache. Falls back to full texts if tokenization can cross word boundaries."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)
        self._cuts = WordSplitter.of(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        words, text_offsets = self._cuts.split(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._remember(encoded.dictionary)
        starts = self._bounds[cache_indices]
        sizes = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        codes = encoded.indices.to_numpy()
        return (
            self._ids[span_indices(starts[codes], sizes[codes])],
            sizes_to_offsets(sizes[codes])[text_offsets],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached ``words``, and return each word's cache index. ``words`` must be distinct."""
        while len(self._words) > MAX_WORDS or self._words.nbytes > MAX_WORD_BYTES:
            half = len(self._words) // 2
            self._words, self._bounds = self._words[:half], self._bounds[: half + 1]
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hit_indices = np.flatnonzero(matches >= 0)
        cache_indices[matches[hit_indices]] = hit_indices

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        token_ids = [self._ids[: self._bounds[-1]]]
        sizes = []
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            word_batch = (
                new_words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, ID_TYPE))
            sizes.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
                ).tolist()
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), np.concatenate(token_ids)
        self._bounds = np.append(
            self._bounds,
            self._bounds[-1] + np.fromiter(chain(*sizes), np.int64).cumsum(),
        )
        return cache_indices


class DocumentEncoder:
    """Encodes documents on the executors, appending ``end_id`` to each one. No other special tokens are added.

    ``path`` is a tokenizer file on the driver, either absolute or relative to ``$TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer = read_tokenizer(path)
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        # Workers reuse broadcast values across tasks, so this dict also caches each worker's encoder.
        self._per_worker = spark.sparkContext.broadcast(
            {"definition": tokenizer.to_str()}
        )

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` values, concatenated token ids and per-document offsets for each slice of a batch."""
        worker_state = self._per_worker.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = WordEncoder(worker_state["definition"])
        start = 0
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            token_ids, offsets = worker_state["encoder"].encode(texts)
            terminated_ids = np.insert(token_ids, offsets[1:], self.end_id)
            yield batch["doc_id"][
                start : start + len(texts)
            ], terminated_ids, offsets + np.arange(len(offsets))
            start += len(texts)
