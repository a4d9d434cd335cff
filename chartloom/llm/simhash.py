"""Detect near-duplicate documents using SimHash fingerprints, grouped by :mod:`chartloom.llm.popcount_grid`.

Texts are read once and never shuffled. All documents with the same fingerprint are treated as a single point.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.batches import map_texts
from chartloom.llm.frames import to_keyed_rows, join_lookup_table, row_key
from chartloom.llm.popcount_grid import fingerprint_components
from chartloom.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Texts are tokenized in chunks of about this many bytes, small enough for the bit counts to fit in 16-bit integers.
_SECTION_BYTES = 1 << 16
_WHITE_SPACE = re.compile(rb"\s")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of the XXH64
    hashes of the text's shingles, including duplicates. A text with fewer than ``shingle_words`` words forms a single
    shingle. Null and blank texts hash to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked when their Hamming distance is at most ``max_distance``, so all null and blank texts form
    one group. ``component_id`` is null only if every id in the group is null. Sharing an id does not link rows.
    """
    df = _with_representative(docs, shingle_words, max_distance, id_column, text_column)
    return df.select(
        "key.doc_id",
        "fingerprint",
        F.col("representative.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id, with all its columns, from each of the :func:`near_duplicate_groups`.

    Ties on id are broken by a hash of the text, and then by keeping the row whose JSON representation sorts first.
    """
    clustered_df = _with_representative(
        docs, shingle_words, max_distance, id_column, text_column
    )
    is_representative = F.col("key") == F.col("representative")
    duplicates_df = materialize(
        clustered_df.groupBy("key", is_representative.alias("stays"))
        .count()
        .where("count > 1 OR NOT stays")
    )
    keyed_df = to_keyed_rows(docs, id_column, text_column)
    deduped_df = join_lookup_table(
        keyed_df, duplicates_df.select("key"), "key", "left_anti"
    )
    if not duplicates_df.where("stays").isEmpty():
        tied_df = join_lookup_table(
            keyed_df, duplicates_df.where("stays").select("key"), "key", "left_semi"
        )
        deduped_df = deduped_df.unionByName(
            tied_df.groupBy("key").agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
    return deduped_df.select("row.*")


def _with_representative(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the key of its group's ``representative``."""
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    hashed_df = materialize(
        docs.select(row_key(id_column, text_column).alias("key"), fingerprint)
    )
    nulls_last = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    fingerprints_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min(nulls_last).alias("first"), F.count("*").alias("rows")
        )
    )

    components_df = fingerprint_components(
        fingerprints_df.select("fingerprint"), max_distance
    )
    members_df = components_df.selectExpr(
        "stack(2, node, component) AS (fingerprint)", "component"
    ).distinct()
    # Most fingerprints belong to a single document and have no edges, so filter them out early.
    duplicates_df = (
        fingerprints_df.join(members_df, "fingerprint", "left")
        .where("rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    duplicates_df = materialize(duplicates_df)
    representatives_df = duplicates_df.groupBy("component").agg(
        F.min("first")["key"].alias("representative")
    )
    lookup_df = join_lookup_table(
        duplicates_df,
        representatives_df,
        "component",
        "inner",
        spread_by=["fingerprint"],
    )
    joined_df = join_lookup_table(
        hashed_df,
        lookup_df.select("fingerprint", "representative"),
        "fingerprint",
        "left",
        spread_by=["key"],
    )
    return joined_df.withColumn("representative", F.coalesce("representative", "key"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = [
        _majority_bits(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for words in _split_word_chunks(text, shingle_words):
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return 2 * bit_counts > num_shingles


def _split_word_chunks(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield overlapping word chunks so each shingle is in exactly one. A text shorter than a shingle is one chunk."""
    words, start, is_short = [], 0, True
    while start < len(text):
        boundary = _WHITE_SPACE.search(text, start + _SECTION_BYTES)
        stop = boundary.start() if boundary else len(text)
        words = words + text[start:stop].lower().split()
        start = stop
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            is_short = False
    if is_short:
        yield words
