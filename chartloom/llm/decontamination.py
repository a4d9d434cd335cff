"""Find and remove benchmark passages in training documents using a broadcast hash set of benchmark n-grams.

Texts are tokenized into words: runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. A *window*
is ``window_words`` consecutive words of a benchmark item, or the entire item if it is shorter; an item without words
has no windows. Every position of every document is probed in a single codegen loop: first by a prefix hash, which gives
the lengths of the windows that may start there, then by the hash of each candidate window. Hits are verified against
the window text to rule out hash collisions. Only hits are aggregated, one small row per document is materialized, and
all processing stays in the JVM.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.frames import (
    to_keyed_rows,
    join_lookup_table,
    row_key,
    salted_join,
    sanitize_text,
)
from chartloom.sources.storage import materialize

WINDOW_WORDS = 10

# Larger window sets are broadcast in chunks of about this size, with one document scan per chunk.
BROADCAST_BYTES = 128 << 20

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# List characters individually: Java regex classes use a lookup table for those, but test ranges sequentially.
_SEPARATOR_CLASS = "".join(f"\\x{ord(char):02X}" for char in _SEPARATORS)
_ROW_OVERHEAD_BYTES = 64
_PREFIX_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find the spans in each row of ``docs`` that overlap with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window), ``spans`` (maximal runs of those
    words, with zero-based ``start`` and exclusive ``stop``) and the sorted, distinct ``item_ids`` that matched.
    Null text has no words, and duplicate rows each get a result. An item with a null id produces hits but is not
    listed. If the benchmark is empty, every document is clean; if ``docs`` is empty, no rows are returned.
    """
    scan_df = _scan_documents(
        docs,
        benchmark,
        window_words,
        id_column,
        text_column,
        broadcast_bytes,
        clean_too=True,
    )
    word_counts = scan_df.where("opens").select("key", "n_words")
    return salted_join(
        word_counts, _aggregate_hits_by_document(scan_df), "key", "left"
    ).selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that contain no ``benchmark`` window, unchanged. Null and empty texts are kept."""
    hits = _scan_documents(
        docs,
        benchmark,
        window_words,
        id_column,
        text_column,
        broadcast_bytes,
        clean_too=False,
    )
    keyed_df = to_keyed_rows(docs, id_column, text_column)
    return join_lookup_table(
        keyed_df, hits.select("key").distinct(), "key", "left_anti"
    ).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return all rows of ``docs`` with contaminated words and their trailing separators removed.

    Clean and null texts are unchanged. Words on either side of a removed span become adjacent and are not rescanned.
    """
    hits = _scan_documents(
        docs,
        benchmark,
        window_words,
        id_column,
        text_column,
        broadcast_bytes,
        clean_too=False,
    )
    spans = materialize(_aggregate_hits_by_document(hits).select("key", "spans"))
    joined_df = salted_join(
        to_keyed_rows(docs, id_column, text_column), spans, "key", "left"
    )
    text = F.col("row")[text_column]
    # Prepend a sentinel word so that segment 0 holds any leading separators and segment n + 1 holds word n.
    segments = F.regexp_extract_all(
        F.concat(F.lit("0 "), sanitize_text(text)),
        F.lit(f"[^{_SEPARATOR_CLASS}]+[{_SEPARATOR_CLASS}]*"),
        0,
    )
    has_hits = F.col("spans").isNotNull()
    hit_indices = F.flatten(
        F.transform("spans", lambda span: F.sequence(span["start"] + 1, span["stop"]))
    )
    clean_indices = F.array_except(
        F.sequence(F.lit(0), F.size("pieces") - 1), hit_indices
    )
    clean_text = F.substr(
        F.array_join(F.transform(clean_indices, lambda i: F.get("pieces", i)), ""),
        F.lit(3),
    )
    clean_row = F.col("row").withField(
        f"`{text_column}`", F.when(has_hits, clean_text).otherwise(text)
    )
    return (
        joined_df.withColumn("pieces", F.when(has_hits, segments))
        .select(clean_row.alias("row"))
        .select("row.*")
    )


def _tokenize_words(text: Column | str) -> Column:
    """Split text into words, lowercasing A-Z and replacing separators with spaces in one pass to avoid a regex."""
    spaces = " " * len(_SEPARATORS)
    normalised = F.translate(
        sanitize_text(text),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + spaces,
    )
    return F.array_remove(F.split(normalised, " "), "")


def _hash_words(count: int) -> Column:
    """Hash ``count`` elements of ``words`` beginning at ``start``, without building an intermediate string."""
    words_sql = ", ".join(f"get(words, start + {i})" for i in range(count))
    return F.expr(f"xxhash64({words_sql})")


def _window_hash(lengths: Sequence[int]) -> Column:
    """Hash the ``length`` words beginning at ``start``, where ``length`` is one of ``lengths``."""
    return F.coalesce(
        *(F.when(F.col("length") == length, _hash_words(length)) for length in lengths)
    )


def _window_text() -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with its ``window_hash``, ``window_length`` and the ``items`` containing it."""
    items = benchmark.select("item_id", _tokenize_words("text").alias("words")).where(
        F.size("words") > 0
    )
    items_with_length = items.withColumn(
        "length", F.least(F.size("words"), F.lit(window_words))
    )
    return (
        items_with_length.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
        )
        .groupBy(
            _window_hash(range(1, window_words + 1)).alias("window_hash"),
            F.col("length").alias("window_length"),
            _window_text().alias("window"),
        )
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )


def _build_prefix_index(windows: DataFrame, prefix_len: int) -> DataFrame:
    """Map each prefix hash to the ``lengths`` of the windows with that prefix. Returns at most one row per window."""
    words_df = windows.withColumns({"words": F.split("window", " "), "start": F.lit(0)})
    return words_df.groupBy(_hash_words(prefix_len).alias("lead")).agg(
        F.collect_set("window_length").alias("lengths")
    )


def _match_windows(
    words_df: DataFrame, windows: DataFrame, lengths: Sequence[int], clean_too: bool
) -> DataFrame:
    """Return one row per verified hit. With ``clean_too``, every document has one row flagged ``opens``."""
    last_start = F.greatest(F.size("words") - min(lengths), F.lit(0))
    prefix_len = min(_PREFIX_WORDS, *lengths)
    keep_doc_start = (F.col("start") == 0) & F.lit(clean_too)
    probes = (
        words_df.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .join(
            F.broadcast(_build_prefix_index(windows, prefix_len)),
            _hash_words(prefix_len) == F.col("lead"),
            "left",
        )
        .where(keep_doc_start | F.col("lead").isNotNull())
        .select(
            "key",
            "words",
            "start",
            F.posexplode_outer("lengths").alias("turn", "length"),
        )
    )
    # Referencing both sides in one operand keeps the text comparison out of the join key: it runs only on hash matches.
    text_matches = F.equal_null(F.nullif(F.col("window"), _window_text()), F.lit(None))
    is_doc_marker = keep_doc_start & (F.coalesce("turn", F.lit(0)) == 0)
    is_hit = F.col("window").isNotNull()
    return (
        probes.join(
            F.broadcast(windows),
            (_window_hash(lengths) == F.col("window_hash")) & text_matches,
            "left",
        )
        .where(is_doc_marker | is_hit)
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            is_doc_marker.alias("opens"),
            F.when(is_hit, F.struct("start", "window_length")).alias("hit"),
            "items",
        )
    )


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    id_column: str,
    text_column: str,
    broadcast_bytes: int,
    clean_too: bool,
) -> DataFrame:
    """Run :func:`_match_windows` for all windows of ``benchmark`` and return the materialized results."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1.")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    size = (
        F.octet_length("window")
        + F.octet_length(F.to_json("items"))
        + 8 * F.size("items")
        + _ROW_OVERHEAD_BYTES
    )
    total_bytes, lengths = windows.agg(
        F.sum(size), F.sort_array(F.collect_set("window_length"))
    ).first()
    num_chunks = math.ceil((total_bytes or 1) / broadcast_bytes)
    words_df = docs.select(
        row_key(id_column, text_column).alias("key"),
        _tokenize_words(text_column).alias("words"),
    )
    chunks = [
        windows.where(F.pmod("window_hash", F.lit(num_chunks)) == i)
        for i in range(num_chunks)
    ]
    scans = [
        _match_windows(words_df, chunk, lengths or [window_words], clean_too and i == 0)
        for i, chunk in enumerate(chunks)
    ]
    # Materialize each chunk's hits so that its broadcast can be released before the next one is built.
    return reduce(DataFrame.unionByName, map(materialize, scans))


def _aggregate_hits_by_document(scan_df: DataFrame) -> DataFrame:
    """Compute ``n_hit``, ``spans`` and ``item_ids`` for each ``key`` with hits. Duplicate rows have no effect."""
    positions = F.transform(
        F.collect_set("hit"),
        lambda h: F.sequence(h["start"], h["start"] + h["window_length"] - 1),
    )
    hits = scan_df.where("hit IS NOT NULL")
    grouped = hits.groupBy("key").agg(
        F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit_words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "item_ids"
        ),
    )
    next_positions = F.transform("hit_words", lambda position: position + 1)
    starts = F.array_except("hit_words", next_positions)
    stops = F.array_except(next_positions, "hit_words")
    spans = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )
    return grouped.select(
        "key",
        F.size("hit_words").cast("long").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )
