"""Split texts into pieces that can be tokenized independently without changing the result.

Safe split points depend on the tokenizer's normaliser, pre-tokenizer and added tokens. Two common pipelines are known
to be safe to split before the whitespace that precedes a word, and between a letter and trailing punctuation. For any
other pipeline, texts are left unsplit.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import to_binary_array, sizes_to_offsets

BOUNDARY_PUNCTUATION = ".,;:!?"

# Supported pipelines: byte-level (a space attaches to the next word) and bare-word (lowercased, whitespace removed).
_BYTE_LEVEL_STAGES = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_BARE_WORD_STAGES = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

_OTHER, _GAP, _VISIBLE, _LETTER, _STOP = range(5)


def _classify_byte(byte: int) -> int:
    if byte in b" \n":
        return _GAP
    if chr(byte) in BOUNDARY_PUNCTUATION:
        return _STOP
    # Control characters and the UTF-8 lead bytes of non-ASCII whitespace.
    if byte < 0x20 or byte in b"\xc2\xe1\xe2\xe3":
        return _OTHER
    return _LETTER if bytes([byte]).isalpha() else _VISIBLE


def _flatten_stages(component: dict | None) -> list[dict]:
    """Flatten a normaliser or pre-tokenizer into stages, dropping ``trim_offsets`` as it only affects offsets."""
    if component is None:
        return []
    if component["type"] == "Sequence":
        children = component.get("normalizers") or component.get("pretokenizers") or []
        return [stage for child in children for stage in _flatten_stages(child)]
    return [{key: value for key, value in component.items() if key != "trim_offsets"}]


def _crosses_word_boundary(token: dict, is_normalised: bool) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return bool(
        is_context_sensitive
        or (is_normalised and token["normalized"])
        or re.search(rf"[\s{BOUNDARY_PUNCTUATION}]", token["content"])
    )


@dataclass(frozen=True)
class WordSplitter:
    """Splits texts at boundaries that are safe for a given tokenizer.

    ``kinds`` maps each byte to its class, or is ``None`` if no split is safe. ``has_bare_words`` is true for the
    bare-word pipeline.
    """

    kinds: bytes | None
    has_bare_words: bool = False

    @classmethod
    def of(cls, tokenizer_json: str) -> WordSplitter:
        """Build a splitter from a tokenizer's JSON definition."""
        config = json.loads(tokenizer_json)
        stages = _flatten_stages(config["normalizer"]) + _flatten_stages(
            config["pre_tokenizer"]
        )
        has_bare_words = stages == _BARE_WORD_STAGES
        added_tokens = config["added_tokens"]
        if stages not in (_BYTE_LEVEL_STAGES, _BARE_WORD_STAGES) or any(
            _crosses_word_boundary(token, has_bare_words) for token in added_tokens
        ):
            return cls(None)
        # Added tokens are extracted first, so whitespace before one becomes trailing whitespace and must not be split.
        added_first_bytes = {token["content"].encode()[0] for token in added_tokens}
        return cls(
            bytes(
                _OTHER if byte in added_first_bytes else _classify_byte(byte)
                for byte in range(256)
            ),
            has_bare_words,
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the pieces of all texts and the per-text offsets into it. The split is lossless."""
        if self.kinds is None:
            return texts.cast(pa.string()), np.arange(len(texts) + 1)
        data = b"".join(texts.cast(pa.binary()).to_pylist())
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        byte_classes = np.frombuffer(
            data.translate(self.kinds) + bytes([_OTHER]), np.uint8
        )
        is_start = np.append(
            (byte_classes[:-1] == _GAP) & (byte_classes[1:] >= _VISIBLE), False
        )
        is_start[1:] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _STOP)
        is_start[text_offsets - 1] = False
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        return to_binary_array(np.frombuffer(data, np.uint8), starts).view(
            pa.string()
        ), np.searchsorted(starts, text_offsets)
