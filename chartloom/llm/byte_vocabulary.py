"""A byte-level BPE vocabulary as arrays, and the split of texts into the pre-tokens that merges stay within."""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from chartloom.errors import InputError
from chartloom.llm.batches import (
    SLICE_BYTES,
    SplitTexts,
    split_bytes,
    flat_bytes,
    split_text_chunks,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

OTHER, LETTER, NUMBER, SPACE = range(4)

# What the byte-level split takes together with a leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

SECTION_BYTES = SLICE_BYTES

# The last blank or line break of a run always starts a pre-token. No white space begins with a byte that may follow it.
_PRE_TOKEN_START = re.compile(rb"[ \n](?=[!-~\xC3-\xE0\xE4-\xF4])")


@dataclass(frozen=True, eq=False)
class ByteVocabulary:
    """What tasks need of a tokenizer file. Its size depends on the file alone."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    special_ids: dict[bytes, int]
    character_kinds: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The row of ``merges`` (left id, right id, merged id) for each pair of ids, or -1."""
        pairs = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self.sorted_pairs, pairs)
        return np.where(self.sorted_pairs[found] == pairs, self.pair_ranks[found], -1)

    def sections(self, texts: pa.Array) -> Iterator[pa.Array]:
        """``texts`` as they are, or a single very long one in consecutive sections that encode as the whole does.

        Working memory then depends on ``SECTION_BYTES`` and the longest stretch without a blank, not on the text.
        """
        could_cut_a_special = re.search(b"[ \n]", b"".join(self.special_ids))
        return (
            iter([texts])
            if could_cut_a_special
            else split_text_chunks(texts, _PRE_TOKEN_START, SECTION_BYTES)
        )

    def pre_tokenize(self, texts: pa.Array) -> SplitTexts:
        """Cut out special strings, and the rest into contractions and runs of letters, digits, spaces or other signs.

        A run of white space leaves its last character to what follows: a blank joins the next run, and any other
        character stands alone.
        """
        data, offsets = flat_bytes(texts)
        kinds = self._kind_of_each_byte(data)
        specials = self._special_spans(data, offsets)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = edge[np.array(specials, np.int64).ravel()] = True

        starts = edge.copy()
        starts[1:-1] |= kinds[1:] != kinds[:-1]
        last_space = np.flatnonzero(
            (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1:-1]
        )
        starts[last_space + 1] = data[last_space] != ord(" ")
        while (continued := data[last_space] >> 6 == 0b10).any():
            last_space -= continued
        starts[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
        for ending in CONTRACTIONS:
            at = apostrophes
            for step, byte in enumerate(ending, 1):
                at = at[~edge[at + step]]
                at = at[data[at + step] == byte]
            starts[at + 1], starts[at + 1 + len(ending)] = False, True
        for start, stop in specials:
            starts[start + 1 : stop] = False

        cuts = np.flatnonzero(starts)
        return SplitTexts.of(split_bytes(data, cuts), np.searchsorted(cuts, offsets))

    def _kind_of_each_byte(self, data: np.ndarray) -> np.ndarray:
        kinds = self.character_kinds[data]
        wide = np.flatnonzero(data >= 0x80)
        characters = code_points(data[wide].tobytes().decode())
        widths = 2 + (characters >= 0x800) + (characters >= 0x10000)
        kinds[wide] = np.repeat(self.character_kinds[characters], widths)
        return kinds

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self.special_ids:
            return []
        special = re.compile(
            b"|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
        )
        return [
            match.span()
            for text in pairwise(offsets.tolist())
            for match in special.finditer(data.data, *text)
        ]


def code_points(text: str) -> np.ndarray:
    """The characters of ``text`` as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise InputError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return str(Path(folder, name))


@cache
def load_vocabulary(path: str) -> ByteVocabulary:
    """Read a ``tokenizers`` JSON file on the submitting machine, once; refuse one that would be encoded wrongly."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if problem := _find_unsupported_feature(spec):
        raise InputError(
            f"{path} is not a plain byte-level BPE tokenizer: it has {problem}."
        )
    ids = spec["model"]["vocab"]
    alphabet = _byte_alphabet()
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int32
    ).reshape(-1, 3)
    last_made = np.full(max(ids.values()) + 1, -1)
    np.maximum.at(last_made, merges[:, 2], np.arange(len(merges)))
    if (last_made[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
        raise InputError(
            f"{path} has a merge that comes before one that makes its parts."
        )

    special_ids = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    byte_of = {sign: byte for byte, sign in enumerate(alphabet)}
    spelled = ids | {token["content"]: token["id"] for token in spec["added_tokens"]}
    by_id = {
        n: bytes(map(byte_of.get, t)) if byte_of.keys() >= set(t) else t.encode()
        for t, n in spelled.items()
    }
    # A last pair that is larger than any real one keeps every search inside the table.
    keys = np.append(
        merges[:, 0].astype(np.int64) << 32 | merges[:, 1], np.iinfo(np.int64).max
    )
    order = np.argsort(keys)
    return ByteVocabulary(
        token_bytes=pa.array(
            [by_id.get(n, b"") for n in range(max(by_id) + 1)], pa.large_binary()
        ),
        byte_ids=np.array([ids[sign] for sign in alphabet], np.int32),
        merges=merges,
        sorted_pairs=keys[order],
        pair_ranks=order.astype(np.int32),
        special_ids=special_ids,
        character_kinds=_character_classes(),
    )


def _find_unsupported_feature(spec: dict) -> str | None:
    model = spec["model"]
    split = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    features = {
        "another model": model.get("type") != "BPE",
        "a normalizer": spec.get("normalizer"),
        "another split": split.get("type") != "ByteLevel"
        or split.get("use_regex") is False,
        "a prefix space": split.get("add_prefix_space"),
        "dropout, affixes or merges that are skipped": any(
            model.get(option) for option in options
        ),
        "added tokens that depend on their surroundings": any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        "no token for some byte": any(
            sign not in model["vocab"] for sign in _byte_alphabet()
        ),
    }
    return next((name for name, present in features.items() if present), None)


def _byte_alphabet() -> list[str]:
    """How the file spells each byte: visible Latin-1 signs as themselves, the others in order from U+0100."""
    hidden = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + hidden.index(byte)) if byte in hidden else chr(byte)
        for byte in range(256)
    ]


@cache
def _character_classes() -> np.ndarray:
    """The kind of every code point by the Unicode tables of ``tokenizers``, which need not be Python's version."""
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, all_but in ((LETTER, r"\P{L}+"), (NUMBER, r"\P{N}+"), (SPACE, r"\S+")):
        kinds[code_points(Replace(Regex(all_but), "").normalize_str(everything))] = kind
    return kinds
