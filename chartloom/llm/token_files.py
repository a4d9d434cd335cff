"""Binary token id files for a training loop, with Elias-Fano encoded document boundaries.

A folder holds shards in ascending order of document id:

- ``shard-<n>.ids``: the concatenated token ids of its documents, little-endian, 2 bytes each or 4 if required.
- ``shard-<n>.idx``: a header and two Elias-Fano sequences: document boundaries and document ids. A boundary takes
  about 13 bits for documents of a thousand tokens, compared with 64 in a plain offset table.
- ``manifest``: a Parquet table with one row per shard, written last.
"""

from __future__ import annotations

import math
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from chartloom.llm.batches import (
    SLICE_BYTES,
    bounded_ranges,
    split_bytes,
    offsets_of,
    text_slices,
)
from chartloom.llm.elias_fano import EliasFano
from chartloom.llm.frames import sanitize_text
from chartloom.llm.task_files import TaskFolder, new_task_folder
from chartloom.llm.word_encoder import WordEncoder
from chartloom.operators.ordered import running_sum, with_running_aggregates
from chartloom.sources.storage import as_uri, materialize

SHARD_TEXT_BYTES = 128 << 20

_MAGIC = b"CLEFIDX1"
# Magic bytes, bytes per token id, number of documents with a null id, and smallest document id.
_HEADER = "<8sBQq"
_DOCUMENTS_PER_LOOKUP = 4096
# Bytes of text per slice. Each slice is looked up against the whole word cache, so fewer, larger slices are cheaper.
_ENCODE_BATCH_BYTES = 6 << 20
_SHARD_STATS_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("shard", "documents", "tokens", "first_id", "last_id")
    }
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a new ``folder``. Returns the manifest.

    Documents are sorted by ascending integer id, nulls first, with ties broken by a hash of the text. A null or empty
    text produces only ``end_id``. Rows are not deduplicated, and an empty input writes only an empty manifest.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else 4
    )
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
    )
    parallelism = spark.sparkContext.defaultParallelism
    total_bytes = (
        texts.selectExpr("sum(8 + coalesce(octet_length(text), 0))").first()[0] or 1
    )
    sorted_texts = (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(
            parallelism * math.ceil(total_bytes / shard_text_bytes / parallelism),
            "doc_id",
            "text_hash",
        )
        .sortWithinPartitions("doc_id", "text_hash")
        .select("doc_id", sanitize_text("text").alias("text"))
    )
    with new_task_folder(spark, folder) as files:
        write_partition = partial(_write_shard, files, tokenizer_json, id_bytes, end_id)
        shard_stats = materialize(
            sorted_texts.mapInArrow(
                write_partition, from_arrow_schema(_SHARD_STATS_SCHEMA)
            )
        )
    running_totals = with_running_aggregates(
        shard_stats, [], ["shard"], {"start": running_sum(F.col("tokens"))}
    )
    running_totals.withColumn("start", F.col("start") - F.col("tokens")).write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    between: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``between`` is an inclusive range of document ids; only the matching shards and byte ranges are read. ``ids`` is an
    array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    if between:
        manifest = manifest.where(
            (F.col("last_id") >= between[0]) & (F.col("first_id") <= between[1])
        )
    partitioned_shards = manifest.select("shard", "start").repartitionByRange(
        max(1, manifest.count()), "shard"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return partitioned_shards.mapInArrow(
        partial(_read_shards, TaskFolder(as_uri(spark, folder)), between, packed),
        schema,
    )


@dataclass(frozen=True)
class ShardIndex:
    """The contents of an ``.idx`` file. The first ``unnamed`` documents have a null id."""

    id_bytes: int
    unnamed: int
    first_id: int
    boundaries: EliasFano
    ids_above_first: EliasFano

    @classmethod
    def build(
        cls, id_bytes: int, doc_ids: np.ndarray, lengths: np.ndarray
    ) -> ShardIndex:
        first_id = int(doc_ids[0]) if len(doc_ids) else 0
        relative_ids = EliasFano.encode((doc_ids - first_id).view(np.uint64))
        return cls(
            id_bytes,
            len(lengths) - len(doc_ids),
            first_id,
            EliasFano.encode(offsets_of(lengths)),
            relative_ids,
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER, _MAGIC, self.id_bytes, self.unnamed, self.first_id
        )
        return header + self.boundaries.to_bytes() + self.ids_above_first.to_bytes()

    @classmethod
    def read(cls, stream: pa.NativeFile) -> ShardIndex:
        magic, *fields = struct.unpack(_HEADER, stream.read(struct.calcsize(_HEADER)))
        if magic != _MAGIC:
            raise ValueError("This is not the index of a token shard.")
        return cls(*fields, EliasFano.read(stream), EliasFano.read(stream))

    def positions(self, between: tuple[int, int] | None) -> range:
        """Return the positions of documents with ids in the inclusive range ``between``, or all positions if None."""
        if between is None:
            return range(len(self.boundaries) - 1)
        low, high = (doc_id - self.first_id for doc_id in between)
        relative_ids = self.ids_above_first
        return range(
            self.unnamed + bisect_left(relative_ids, low),
            self.unnamed + bisect_right(relative_ids, high),
        )

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ids of the documents at positions ``start:stop``."""
        ids = np.zeros(stop - start, np.int64)
        non_null_start = max(start, self.unnamed)
        if non_null_start < stop:
            relative_ids = self.ids_above_first.select(
                non_null_start - self.unnamed, stop - self.unnamed
            )
            ids[non_null_start - start :] = relative_ids.view(np.int64) + self.first_id
        return pa.array(ids, mask=np.arange(start, stop) < self.unnamed)


def _shard_name(shard: int, suffix: str) -> str:
    return f"shard-{shard:07d}.{suffix}"


def _write_shard(
    files: TaskFolder,
    tokenizer_json: str,
    id_bytes: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard, encoder, doc_ids, lengths = (
        TaskContext.get().partitionId(),
        WordEncoder(tokenizer_json),
        [],
        [],
    )
    with files.create(_shard_name(shard, "ids")) as out:
        for batch in chain([first_batch], batches):
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
            for texts in text_slices(batch["text"], _ENCODE_BATCH_BYTES):
                encoded = encoder.encode(texts)
                token_counts = encoded.value_lengths().to_numpy()
                out.write(
                    np.insert(
                        encoded.flatten().to_numpy().astype(f"<u{id_bytes}"),
                        token_counts.cumsum(),
                        end_id,
                    )
                )
                lengths.append(token_counts + 1)
    doc_ids, lengths = np.concatenate(doc_ids), np.concatenate(lengths)
    with files.create(_shard_name(shard, "idx")) as out:
        out.write(ShardIndex.build(id_bytes, doc_ids, lengths).to_bytes())
    id_range = doc_ids[[0, -1]] if len(doc_ids) else (None, None)
    yield pa.record_batch(
        [[value] for value in (shard, len(lengths), lengths.sum(), *id_range)],
        schema=_SHARD_STATS_SCHEMA,
    )


def _read_shards(
    files: TaskFolder,
    between: tuple[int, int] | None,
    packed: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open(_shard_name(entry["shard"], "idx")) as stream:
            index = ShardIndex.read(stream)
        with files.open(_shard_name(entry["shard"], "ids")) as stream:
            for doc_ids, boundaries in _iter_read_ranges(
                index, index.positions(between)
            ):
                offsets = boundaries - boundaries[0]
                raw_bytes = stream.read_at(
                    offsets[-1] * index.id_bytes, boundaries[0] * index.id_bytes
                )
                flat_ids = np.frombuffer(raw_bytes, f"<u{index.id_bytes}").astype("<i4")
                if packed:
                    ids = split_bytes(flat_ids.view(np.uint8), 4 * offsets).cast(
                        pa.binary()
                    )
                else:
                    ids = pa.ListArray.from_arrays(offsets, flat_ids)
                starts = entry["start"] + boundaries[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "n_tokens": np.diff(offsets),
                        "ids": ids,
                    }
                )


def _iter_read_ranges(
    index: ShardIndex, positions: range
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the ids and boundaries of the documents at ``positions``, in chunks small enough for a single read."""
    for start in positions[::_DOCUMENTS_PER_LOOKUP]:
        stop = min(start + _DOCUMENTS_PER_LOOKUP, positions.stop)
        doc_ids = index.doc_ids(start, stop)
        boundaries = index.boundaries.select(start, stop + 1).astype(np.int64)
        for low, high in bounded_ranges(boundaries, SLICE_BYTES // 4):
            yield doc_ids[low:high], boundaries[low : high + 1]
