"""Write and read WARC archives, and make whole-file gzip archives seekable.

A single gzip stream is not splittable: one task must read it from the start. :func:`normalise_archives` decompresses
each such file once and rewrites every record as a separate gzip member, with a sidecar index of offsets.
:func:`read_archives` can then assign any range of records to any task, or fetch only the records that match a filter.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartloom.llm.batches import SLICE_BYTES, flat_bytes
from chartloom.llm.frames import join_lookup_table
from chartloom.llm.task_files import BUFFER_BYTES, TaskFolder, new_task_folder
from chartloom.session import shuffle_partitions
from chartloom.sources.storage import as_uri, materialize

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Each line of ``<archive>.idx`` is a JSON object with these fields.
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"

# Records that start within the same span of this many compressed bytes are read by the same task.
READ_SPAN_BYTES = 2 << 20

_INDEXED_HEADERS = {
    "record_type": b"warc-type",
    "record_id": b"warc-record-id",
    "url": b"warc-target-uri",
}
_GZIP_FRAMING = zlib.MAX_WBITS | 16
_RECORD_END = b"\r\n\r\n"
_TYPICAL_HEADER_BYTES = 2048
_WRITE_RESULT_SCHEMA = pa.schema({"archive": pa.string(), "records": pa.int64()})
_NORMALISE_RESULT_SCHEMA = _WRITE_RESULT_SCHEMA.append(pa.field("error", pa.string()))


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one binary WARC ``record`` for each row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the smallest ``page_id`` (nulls
    last) become response records, and the rest become revisit records without a payload. Null html becomes an empty
    payload, a null url becomes ``about:blank``, and line breaks in a url are percent-encoded.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.expr(
        r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')"
    )
    hashed_pages = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 AND original IS NOT NULL")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    http_headers = _header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8")},
        F.length("payload"),
    )
    block = F.when(is_revisit, http_headers).otherwise(
        F.concat(http_headers, "payload")
    )
    warc_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    record = F.concat(
        _header_block("WARC/1.1", warc_headers, F.length("block")),
        "block",
        F.lit(_RECORD_END),
    )
    pages_with_original = join_lookup_table(
        hashed_pages, originals.drop("copies"), "digest", "left", spread_by=["page_id"]
    )
    return pages_with_original.withColumn("block", block).select(record.alias("record"))


def write_archives(records: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Stream each partition's ``record`` values into one whole-file gzip archive in a new ``folder``.

    Returns each ``archive`` with its number of ``records``. An empty input writes no archives.
    """
    with new_task_folder(records.sparkSession, folder) as files:
        write_partition = partial(_write_archive, files, level)
        return materialize(
            records.select("record").mapInArrow(
                write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
            )
        )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in ``source`` to a new folder ``target``, one gzip member per record, with an index.

    Record bytes and order are preserved regardless of record type or the input's gzip member boundaries. A task holds
    one compressed record at a time. Returns ``archive``, ``records`` and ``error``. For a corrupt archive, the records
    before the corruption are kept and ``error`` describes the problem.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(source)
    )
    archives = listing.select(F.substring_index("path", "/", -1).alias("archive"))
    with new_task_folder(spark, target) as files:
        normalise = partial(
            _normalise_partition, TaskFolder(as_uri(spark, source)), files, level
        )
        return materialize(
            archives.mapInArrow(normalise, from_arrow_schema(_NORMALISE_RESULT_SCHEMA))
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes of a normalised folder into one DataFrame."""
    return spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter="*.idx", mode="FAILFAST"
    )


def read_archives(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read a normalised folder, decompressing only the records whose index entries match ``where``.

    Returns ``record_type``, ``record_id``, ``url``, ``page_id``, ``refers_to``, the ``payload`` as stored, and the
    ``payload_bytes`` and SHA-256 ``payload_digest`` of the full payload (taken from the headers for revisit records).
    """
    entries = (
        read_index(spark, folder).where(where).select("archive", "offset", "length")
    )
    partitioned_entries = entries.repartition(
        shuffle_partitions(spark), "archive", F.expr(f"offset DIV {READ_SPAN_BYTES}")
    )
    inflate = partial(_inflate_members, TaskFolder(as_uri(spark, folder)))
    records = partitioned_entries.sortWithinPartitions("archive", "offset").mapInArrow(
        inflate, "head binary, block binary"
    )

    is_http = F.coalesce(
        F.lower(_extract_header("head", "Content-Type")).startswith("application/http"),
        F.lit(False),
    )
    # Headers are nearly always short, so search a prefix first and fall back to the whole block.
    http_end = F.coalesce(
        _headers_end(F.substring("block", 1, _TYPICAL_HEADER_BYTES)),
        _headers_end(F.col("block")),
    )
    with_payload_offset = records.withColumn(
        "http_bytes", F.coalesce(F.when(is_http, http_end), F.lit(0))
    )
    http_headers = F.substring("block", 1, F.col("http_bytes"))
    payload = F.substr("block", F.col("http_bytes") + 1)
    is_revisit = F.col("record_type") == "revisit"
    declared_digest = F.substring_index(
        _extract_header("head", "WARC-Payload-Digest"), "sha256:", -1
    )
    declared_length = _extract_header(http_headers, "Content-Length").try_cast("long")
    return with_payload_offset.withColumns(
        {"record_type": _extract_header("head", "WARC-Type"), "payload": payload}
    ).select(
        "record_type",
        _extract_header("head", "WARC-Record-ID").alias("record_id"),
        _extract_header("head", "WARC-Target-URI").alias("url"),
        _extract_header("head", "Page-ID").try_cast("long").alias("page_id"),
        _extract_header("head", "Refers-To-Page-ID")
        .try_cast("long")
        .alias("refers_to"),
        "payload",
        F.when(is_revisit, declared_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
    )


def _record_id(page_id: str) -> Column:
    """Build a name-based UUID from a page id and digest, so a revisit can reference its response without a lookup."""
    name_hash = F.md5(F.concat_ws(" ", page_id, "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _header_block(
    first_line: str, headers: dict[str, Column], content_length: Column
) -> Column:
    """Serialize the headers with non-null values, followed by a blank line."""
    all_headers = {**headers, "Content-Length": content_length}
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in all_headers.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _headers_end(block: Column) -> Column:
    """Return the number of bytes up to and including the first blank line, or null if there is none."""
    # Latin-1 maps each byte to one character, so this finds a byte position regardless of the payload's encoding.
    blank_line_pos = F.instr(F.decode(block, "ISO-8859-1"), _RECORD_END.decode())
    return F.nullif(blank_line_pos, F.lit(0)) + len(_RECORD_END) - 1


def _extract_header(head: Column | str, name: str) -> Column:
    text = (F.col(head) if isinstance(head, str) else head).cast("string")
    return F.get(
        F.regexp_extract_all(text, F.lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*)")), 0
    )


def _write_archive(
    files: TaskFolder, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():07d}.warc.gz"
    count = 0
    compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
    with files.create(name) as out:
        for batch in chain([first_batch], batches):
            out.write(compressor.compress(flat_bytes(batch["record"])[0]))
            count += len(batch)
        out.write(compressor.flush())
    yield pa.record_batch([[name], [count]], schema=_WRITE_RESULT_SCHEMA)


def _normalise_partition(
    source: TaskFolder,
    target: TaskFolder,
    level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for name in chain.from_iterable(batch["archive"].to_pylist() for batch in batches):
        count, offset, error = 0, 0, None
        with source.open(name) as compressed, target.create(
            f"{name}.idx"
        ) as index, target.create(name) as out:
            try:
                for headers, member in _iter_gzip_members(
                    gzip.GzipFile(fileobj=compressed, mode="rb"), level
                ):
                    index.write(_index_line(name, offset, len(member), headers))
                    offset += out.write(member)
                    count += 1
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
                error = str(exc)
        yield pa.record_batch(
            [[name], [count], [error]], schema=_NORMALISE_RESULT_SCHEMA
        )


def _index_line(
    archive: str, offset: int, length: int, headers: dict[bytes, bytes]
) -> bytes:
    header_fields = {
        key: headers[name].decode(errors="replace")
        for key, name in _INDEXED_HEADERS.items()
        if name in headers
    }
    return (
        json.dumps(
            {"archive": archive, "offset": offset, "length": length, **header_fields}
        ).encode()
        + b"\n"
    )


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """For each record in a decompressed stream, yield its headers and the record compressed as a gzip member."""
    read_line = partial(stream.readline, BUFFER_BYTES)
    for version in filter(bytes.strip, iter(read_line, b"")):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a record, found {version[:40]!r}.")
        header_lines = [version]
        while header_lines[-1].strip():
            header_lines.append(read_line())
        headers = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(b":") for line in header_lines[1:-1])
        }
        if not headers.get(b"content-length", b"").isdigit():
            raise ValueError("A record has no Content-Length.")
        compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
        parts = [compressor.compress(b"".join(header_lines))]
        remaining_bytes = int(headers[b"content-length"])
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, BUFFER_BYTES))):
                raise EOFError("The archive ends inside a record.")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield headers, b"".join(
            [*parts, compressor.compress(_RECORD_END), compressor.flush()]
        )


def _inflate_members(
    files: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    records, batch_bytes = [], 0
    for archive, members in groupby(entries, itemgetter("archive")):
        with files.open(archive) as stream:
            buffer, buffer_start = b"", 0
            for offset, length in map(itemgetter("offset", "length"), members):
                if offset + length > buffer_start + len(buffer):
                    buffer, buffer_start = (
                        stream.read_at(max(length, BUFFER_BYTES), offset),
                        offset,
                    )
                record = zlib.decompress(
                    memoryview(buffer)[offset - buffer_start :][:length], _GZIP_FRAMING
                )
                head, _, block = record[: -len(_RECORD_END)].partition(_RECORD_END)
                records.append({"head": head, "block": block})
                if (batch_bytes := batch_bytes + len(record)) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, batch_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)
