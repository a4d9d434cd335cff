"""Process Arrow batches of text in size-bounded slices without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.llm.frames import sanitize_text

# Per-task working memory is a small multiple of this size or of the longest text, whichever is larger.
SLICE_BYTES = 4 << 20


class SplitTexts(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` is ``distinct[j]`` for ``j`` in ``indices[bounds[i]:bounds[i+1]]``."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, bounds: np.ndarray) -> SplitTexts:
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def chain(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct token, concatenate the lists for each text in token order."""
        gathered = lists.take(self.indices)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.bounds), gathered.values
        )


def split_words(texts: pa.Array) -> SplitTexts:
    """Split on ASCII whitespace. A blank text yields one empty word, so every text has at least one token."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    return SplitTexts.of(words.values, words.offsets.to_numpy())


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of equal values in ``keys``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``data`` split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def bounded_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of consecutive items with a total size up to ``max_size``. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def text_slices(texts: pa.Array, slice_bytes: int | None = None) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` of about ``slice_bytes`` each (default: ``SLICE_BYTES``)."""
    for start, stop in bounded_ranges(flat_bytes(texts)[1], slice_bytes or SLICE_BYTES):
        yield texts[start:stop]


def split_text_chunks(
    texts: pa.Array, boundary: re.Pattern[bytes], chunk_bytes: int
) -> Iterator[pa.Array]:
    """Split a single text at the first ``boundary`` after every ``chunk_bytes``. Yield multiple texts unchanged."""
    if len(texts) > 1:
        yield texts
        return
    data, start = flat_bytes(texts)[0], 0
    while match := boundary.search(data.data, start + chunk_bytes):
        yield split_bytes(data, np.array([start, match.start()]))
        start = match.start()
    yield split_bytes(data, np.array([start, len(data)]))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column in slices of complete, non-null texts."""
    return map_slices(sanitize_text(text), text_slices, func, return_type)


def map_slices(
    column: Column | str,
    slice_batch: Callable[[pa.Array], Iterator[pa.Array]],
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to ``column`` in an Arrow UDF, yielding each slice's result before processing the next."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_batch(batch):
                yield func(batch_slice)
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(column)
