"""Encode texts with the ``tokenizers`` library, caching token ids per word when that gives identical results."""

from __future__ import annotations

import json
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chartloom.llm.batches import offsets_of, split_words

# Cache capacity, at about 60 bytes per word. Once full, uncached words are re-encoded in every slice they appear in.
REMEMBERED_WORDS = 1_000_000

_WORDS_PER_CALL = 512
_WORDWISE_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class WordEncoder:
    """A per-task tokenizer built from its JSON definition. It adds no special tokens and never truncates."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = supports_wordwise_encoding(json.loads(tokenizer_json))
        self.known_words = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self.by_word:
            ids = (
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            return pa.array(ids, self.known_ids.type, size=len(texts))
        split_texts = split_words(texts)
        words = split_texts.distinct.cast(self.known_words.type)
        cache_indices = (
            pc.index_in(words, self.known_words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.known_words) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays(
            [self.known_ids, *self._ask_library(words.take(cache_misses))]
        )
        self.known_words = pa.concat_arrays(
            [self.known_words, words.take(cache_misses)]
        )[:REMEMBERED_WORDS]
        self.known_ids = ids[:REMEMBERED_WORDS]
        return split_texts.chain(ids.take(cache_indices))

    def _ask_library(self, words: pa.Array) -> list[pa.ListArray]:
        encoded_batches = []
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.intp), minlength=len(batch)
            )
            encoded_batches.append(
                pa.ListArray.from_arrays(
                    offsets_of(lengths), np.array(encoding.ids, np.int32)
                )
            )
        return encoded_batches


def supports_wordwise_encoding(spec: dict) -> bool:
    """Return whether per-word encoding is guaranteed to match full-text encoding: no step crosses whitespace."""
    normalizers = _steps(spec.get("normalizer"), "normalizers")
    first_pre_tokenizer, *other_pre_tokenizers = _steps(
        spec.get("pre_tokenizer"), "pretokenizers"
    ) or [None]
    return (
        all(
            step["type"] in _WORDWISE_NORMALIZERS or step == _COLLAPSE_SPACE
            for step in normalizers
        )
        and first_pre_tokenizer in _WHITESPACE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in other_pre_tokenizers)
        and not any(
            char.isspace()
            for token in spec["added_tokens"]
            for char in token["content"]
        )
    )


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []
