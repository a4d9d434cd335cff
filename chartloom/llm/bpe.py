"""Byte-level BPE encoding and decoding using an index of pair occurrences.

Each task processes its partition in size-bounded slices, concatenating the distinct pre-tokens and indexing the
positions of every mergeable pair. Merges are applied in ascending rank order, vectorized over all their positions,
and only the pairs adjacent to a merge are reindexed. Results match the ``tokenizers`` library.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from chartloom.llm.batches import (
    SLICE_BYTES,
    bounded_ranges,
    split_bytes,
    flat_bytes,
    map_slices,
    map_texts,
    offsets_of,
    find_run_offsets,
)
from chartloom.llm.byte_vocabulary import ByteVocabulary

_DELETED = -1


def encode(text: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Encode the full text as token ids. Null or empty text yields no ids, and each special token yields one."""
    return map_texts(text, partial(_encode, vocabulary), "array<int>")


def decode(ids: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return map_slices(ids, _slice_id_lists, partial(_decode, vocabulary), "string")


def round_trip(text: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Encode and decode ``text`` in a single UDF, returning a struct of token ``ids`` and ``decoded`` text."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode(vocabulary, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(vocabulary, ids)], ["ids", "decoded"]
        )

    return map_texts(
        text, encode_and_decode, "struct<ids: array<int>, decoded: string>"
    )


def merge_pre_tokens(vocabulary: ByteVocabulary, pre_tokens: pa.Array) -> pa.ListArray:
    """Apply all BPE merges and return the token ids for each byte string in ``pre_tokens``."""
    data, offsets = flat_bytes(pre_tokens)
    symbols = vocabulary.byte_ids[data]
    is_special = pc.is_in(
        pre_tokens, pa.array(vocabulary.special_ids.keys(), pre_tokens.type)
    )
    for i in pc.indices_nonzero(is_special).to_pylist():
        symbols[offsets[i] : offsets[i + 1]] = _DELETED
        symbols[offsets[i]] = vocabulary.special_ids[pre_tokens[i].as_py()]
    symbols = _PairIndex(vocabulary, symbols, offsets).merge_all()
    token_positions = np.flatnonzero(symbols != _DELETED)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_positions, offsets), symbols[token_positions]
    )


class _PairIndex:
    """A doubly linked list of symbols per pre-token, with an index from merge rank to pair start positions.

    Position -1 is a sentinel that is always marked deleted and terminates every list. Index entries invalidated by
    an adjacent merge are removed lazily when their rank is processed.
    """

    def __init__(
        self, vocabulary: ByteVocabulary, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.vocabulary = vocabulary
        self.symbols = np.append(symbols, np.int32(_DELETED))
        all_positions = np.arange(len(self.symbols), dtype=np.int32)
        self.before = all_positions - 1
        self.after = all_positions + 1
        self.before[offsets] = self.after[offsets - 1] = -1
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._file(all_positions[self.after >= 0])

    def merge_all(self) -> np.ndarray:
        while self.active_ranks:
            self._apply(heapq.heappop(self.active_ranks))
        return self.symbols[:-1]

    def _file(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.ranks(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        mergeable = ranks >= 0
        entries = np.sort(
            ranks[mergeable].astype(np.int64) << 32 | positions[mergeable]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        run_offsets = find_run_offsets(ranks)
        for rank, start, stop in zip(
            ranks[run_offsets[:-1]].tolist(),
            run_offsets.tolist(),
            run_offsets[1:].tolist(),
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(positions[start:stop])

    def _apply(self, rank: int) -> None:
        left, right, merged = self.vocabulary.merges[rank]
        positions = np.concatenate(self.positions.pop(rank), dtype=np.intp)
        positions = positions[
            (self.symbols[positions] == left)
            & (self.symbols[self.after[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.symbols[positions], self.symbols[right_positions] = merged, _DELETED
        self.after[positions], self.before[next_positions] = next_positions, positions
        affected_positions = np.sort(
            np.concatenate([self.before[positions], positions])
        )
        self._file(affected_positions[find_run_offsets(affected_positions)[:-1]])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self.after[positions[:-1]] == positions[1:]
        )
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_start) % 2 == 0]


def _encode(vocabulary: ByteVocabulary, texts: pa.Array) -> pa.ListArray:
    encoded = [_encode_chunk(vocabulary, chunk) for chunk in vocabulary.sections(texts)]
    if len(encoded) == 1:
        return encoded[0]
    ids = pa.concat_arrays([chunk.flatten() for chunk in encoded])
    return pa.ListArray.from_arrays([0, len(ids)], ids)


def _encode_chunk(vocabulary: ByteVocabulary, texts: pa.Array) -> pa.ListArray:
    pre_tokens = vocabulary.pre_tokenize(texts)
    return pre_tokens.chain(merge_pre_tokens(vocabulary, pre_tokens.distinct))


def _slice_id_lists(lists: pa.ListArray) -> Iterator[pa.ListArray]:
    return (
        lists[start:stop]
        for start, stop in bounded_ranges(lists.offsets.to_numpy(), SLICE_BYTES // 4)
    )


def _decode(vocabulary: ByteVocabulary, lists: pa.ListArray) -> pa.Array:
    ids = lists.flatten()
    in_vocab = pc.and_(
        pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.token_bytes))
    )
    data, token_offsets = flat_bytes(
        vocabulary.token_bytes.take(pc.if_else(in_vocab, ids, None)).fill_null(b"")
    )
    texts = split_bytes(
        data, token_offsets[offsets_of(lists.value_lengths().fill_null(0).to_numpy())]
    )
    return pa.array(
        (text.decode(errors="replace") for text in texts.to_pylist()),
        pa.string(),
        size=len(texts),
    )
