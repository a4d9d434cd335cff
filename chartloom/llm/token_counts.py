"""Exact token counts with a fast path for pre-tokens that encode to a single token.

A vocabulary entry does not always encode to one token, because its bytes may merge differently. Every entry is
therefore BPE-merged once, before any text is read, to find those that do. Tasks count these pre-tokens as 1 and merge
only the rest, once per distinct pre-token in each slice. A text's full token id sequence is never materialized.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from chartloom.llm.batches import map_texts, offsets_of
from chartloom.llm.bpe import merge_pre_tokens
from chartloom.llm.byte_vocabulary import ByteVocabulary


def token_count(text: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Count the tokens in the full text without adding special tokens.

    Null and empty texts count as 0; a special token in the text counts as 1.
    """
    return map_texts(
        text, partial(_count_tokens, vocabulary, prove_whole_tokens(vocabulary)), "long"
    )


@cache
def prove_whole_tokens(vocabulary: ByteVocabulary) -> pa.Array:
    """Return the vocabulary byte strings that encode to exactly one token as standalone pre-tokens."""
    lengths = merge_pre_tokens(vocabulary, vocabulary.token_bytes).value_lengths()
    return vocabulary.token_bytes.filter(pc.equal(lengths, 1))


def _count_tokens(
    vocabulary: ByteVocabulary, whole_tokens: pa.Array, texts: pa.Array
) -> pa.Array:
    return pa.array(
        sum(
            _count_chunk_tokens(vocabulary, whole_tokens, chunk)
            for chunk in vocabulary.sections(texts)
        )
    )


def _count_chunk_tokens(
    vocabulary: ByteVocabulary, whole_tokens: pa.Array, texts: pa.Array
) -> np.ndarray:
    pre_tokens = vocabulary.pre_tokenize(texts)
    counts = np.ones(len(pre_tokens.distinct), np.int32)
    merge_indices = np.flatnonzero(
        ~pc.is_in(pre_tokens.distinct, whole_tokens).to_numpy(zero_copy_only=False)
    )
    counts[merge_indices] = (
        merge_pre_tokens(vocabulary, pre_tokens.distinct.take(merge_indices))
        .value_lengths()
        .to_numpy()
    )
    return np.diff(offsets_of(counts[pre_tokens.indices])[pre_tokens.bounds])
