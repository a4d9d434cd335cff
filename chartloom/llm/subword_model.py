"""A text classifier based on hashed subword embeddings.

It follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).

A word vector is the mean of the learned embeddings of the word and its character n-grams, all hashed into one table.
A document vector is the mean of its word vectors, and a linear layer with a softmax turns it into probabilities.
Case and punctuation are preserved because they are strong quality signals. Mean pooling ignores word order, so a word
that repeats the previous one is replaced with a repeat marker, which lets the model detect keyword stuffing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartloom.llm.batches import (
    SLICE_BYTES,
    SplitTexts,
    flat_bytes,
    offsets_of,
    split_words,
    split_text_chunks,
    text_slices,
)
from chartloom.llm.byte_vocabulary import code_points

# Words never contain whitespace, so it is safe to use for the word boundary and repeat markers.
_WORD_END = " "
_REPEAT_MARKER = "\t"

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Characters hashed per chunk. Hashing needs about 50 bytes per character, so this bounds memory use.
_SIGNS_AT_ONCE = 1 << 15

# Texts longer than this are scored in chunks that each begin just before a word.
_SECTION_BYTES = SLICE_BYTES
_BEFORE_WORD = re.compile(rb"\s\S")


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters. The embedding table has ``2**hash_bits`` rows."""

    hash_bits: int = 17
    dimensions: int = 8
    shortest_ngram: int = 2
    longest_ngram: int = 4
    epochs: int = 5
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Learned ``embeddings`` (table rows by dimensions) and ``output`` weights (dimensions by classes)."""

    settings: SubwordSettings
    embeddings: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of class probabilities per text."""
        logit_sums, word_counts, last_word = 0, 0, None
        for chunk in split_text_chunks(
            pc.ascii_ltrim_whitespace(texts), _BEFORE_WORD, _SECTION_BYTES
        ):
            words = split_words(chunk.cast(pa.large_string()))
            distinct, indices, bounds = _mark_repeated_words(words, last_word)
            logit_sums += np.column_stack(
                [
                    np.add.reduceat(logits[indices], bounds[:-1])
                    for logits in self._word_logits(distinct)
                ]
            )
            word_counts += np.diff(bounds)
            last_word = words.distinct[words.indices[-1]].as_py()
        return _softmax(logit_sums / word_counts[:, None])

    def _word_logits(self, words: pa.Array) -> np.ndarray:
        """Return the logits of each individual word, with shape (classes, words)."""
        feature_counts = _feature_counts(words, self.settings)
        offsets, position = offsets_of(feature_counts), 0
        # Averaging commutes with the output layer, so project the embeddings first and sum one scalar per class.
        projected = np.ascontiguousarray((self.embeddings @ self.output).T, np.float64)
        logit_sums = np.zeros((len(projected), len(words)))
        for indices in _embedding_indices(words, self.settings):
            word_slice, bounds = _find_overlapping_runs(
                offsets, position, position + len(indices)
            )
            logit_sums[:, word_slice] += np.add.reduceat(
                projected.take(indices, axis=1), bounds[:-1], axis=1
            )
            position += len(indices)
        return np.divide(logit_sums, feature_counts, out=logit_sums)


def fit_subword_model(
    texts: pa.Array, labels: np.ndarray, num_classes: int, settings: SubwordSettings
) -> SubwordModel:
    """Train with per-example SGD on the log loss, decaying the learning rate linearly to zero.

    With no training texts, the model predicts equal probabilities for all classes.
    """
    rng = np.random.default_rng(settings.seed)
    shape = (1 << settings.hash_bits, settings.dimensions)
    embeddings = np.zeros(shape, np.float32)
    output = rng.normal(0, 1, (settings.dimensions, num_classes)).astype(np.float32)
    examples = list(
        chain.from_iterable(
            _featurize_texts(batch, settings) for batch in text_slices(texts)
        )
    )
    training_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(settings.epochs)]
    )
    for step, example_index in enumerate(training_order):
        indices, weights = examples[example_index]
        vectors = embeddings.take(indices, axis=0)
        mean = weights @ vectors
        error = _softmax(mean @ output)
        error[labels[example_index]] -= 1
        error *= settings.learning_rate * (1 - step / len(training_order))
        embeddings[indices] = vectors - np.outer(weights, output @ error)
        # Every example updates the output layer but only a few embeddings, so the layer uses a smaller step size.
        output -= np.outer(mean, error) / (settings.dimensions * (1 + mean @ mean))
    return SubwordModel(settings, embeddings, output)


def _feature_counts(words: pa.Array, settings: SubwordSettings) -> np.ndarray:
    """Count each word's features: one for the word itself and one per n-gram, including boundary markers."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    return 1 + sum(
        np.maximum(lengths - n + 1, 0)
        for n in range(settings.shortest_ngram, settings.longest_ngram + 1)
    )


def _embedding_indices(
    words: pa.Array, settings: SubwordSettings
) -> Iterator[np.ndarray]:
    """Yield the flattened embedding indices of all words, one character chunk at a time. A chunk may end mid-word."""
    padded_words = pc.binary_join_element_wise(
        _WORD_END, words.cast(pa.string()), _WORD_END, ""
    )
    text = str(flat_bytes(padded_words)[0].data, "utf-8")
    offsets = offsets_of(pc.utf8_length(padded_words).to_numpy())
    hash_shift = np.uint64(64 - settings.hash_bits)
    partial_hash = np.uint64(0)
    for start in range(0, len(text), _SIGNS_AT_ONCE):
        chunk_size = min(_SIGNS_AT_ONCE, len(text) - start)
        window_size = chunk_size + settings.longest_ngram - 1
        char_codes = code_points(text[start : start + window_size].ljust(window_size))
        word_slice, bounds = _find_overlapping_runs(offsets, start, start + chunk_size)
        word_ends = offsets[1:][word_slice] - start
        remaining_chars = (
            np.repeat(word_ends, np.diff(bounds)) - np.arange(chunk_size)
        ).astype(np.uint64)

        # A word hash is a sum over its characters, so an incomplete word's partial hash carries into the next chunk.
        word_hashes = np.add.reduceat(
            _mix_hash(remaining_chars << np.uint64(32) | char_codes[:chunk_size]),
            bounds[:-1],
        )
        word_hashes[:1] += partial_hash
        is_complete = word_ends <= chunk_size
        partial_hash = word_hashes[~is_complete].sum()

        # Column 0 holds the whole word, at its last character; the others hold the n-grams starting at each character.
        indices = np.full(
            (chunk_size, settings.longest_ngram - settings.shortest_ngram + 2),
            -1,
            np.int32,
        )
        indices[word_ends[is_complete] - 1, 0] = word_hashes[is_complete] >> hash_shift
        rolling_hashes = np.ones(chunk_size, np.uint64)
        for n in range(1, settings.longest_ngram + 1):
            rolling_hashes = (
                rolling_hashes + char_codes[n - 1 : n - 1 + chunk_size]
            ) * _MULTIPLIER
            if n >= settings.shortest_ngram:
                np.copyto(
                    indices[:, 1 + n - settings.shortest_ngram],
                    rolling_hashes >> hash_shift,
                    "unsafe",
                    remaining_chars >= n,
                )
        yield indices[indices >= 0]


def _find_overlapping_runs(
    offsets: np.ndarray, start: int, stop: int
) -> tuple[slice, np.ndarray]:
    """Return the slice of runs that overlap ``start:stop``, and their ``offsets`` within that range."""
    first, last = np.searchsorted(offsets, [start, stop - 1], "right") - 1
    return (
        slice(first, last + 1),
        np.clip(offsets[first : last + 2], start, stop) - start,
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIER
    return (values ^ values >> np.uint64(32)) * _MULTIPLIER


def _mark_repeated_words(
    words: SplitTexts, previous_word: str | None = None
) -> SplitTexts:
    distinct, indices, bounds = words
    is_repeat = indices == np.roll(indices, 1)
    is_repeat[bounds[:-1]] = False
    is_repeat[0] = distinct[indices[0]].as_py() == previous_word
    distinct_with_marker = pa.concat_arrays(
        [distinct, pa.array([_REPEAT_MARKER], distinct.type)]
    )
    return SplitTexts(
        distinct_with_marker, np.where(is_repeat, len(distinct), indices), bounds
    )


def _featurize_texts(
    texts: pa.Array, settings: SubwordSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct embedding indices and their weights in the document vector."""
    words = _mark_repeated_words(split_words(texts))
    feature_counts = _feature_counts(words.distinct, settings)
    index_chunks = list(_embedding_indices(words.distinct, settings))
    indices_by_word = pa.ListArray.from_arrays(
        offsets_of(feature_counts), np.concatenate(index_chunks)
    )
    for start, stop in pairwise(words.bounds):
        word_ids, word_counts = np.unique(words.indices[start:stop], return_counts=True)
        indices, inverse = np.unique(
            indices_by_word.take(word_ids).values.to_numpy(), return_inverse=True
        )
        weights = np.repeat(
            word_counts / feature_counts[word_ids] / (stop - start),
            feature_counts[word_ids],
        )
        yield indices, np.bincount(inverse, weights).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
