"""Detect hot keys, which have too many rows for one task, and salt them to avoid skewed joins.

Unidentified readings are assigned to a placeholder patient, so a single key can account for much of a table.
The choice of hot keys affects only how work is distributed, never the result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.schema import LINE_NO
from chartloom.session import max_group_rows, rows_per_task, shuffle_partitions

log = logging.getLogger(__name__)

# A key outside the top 10,000 has less than 0.01% of the rows. Regular sorts and joins handle it by spilling to disk.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 10_000

# Salt buckets are hash-partitioned. With only a few per partition, some partitions would get twice the average load.
_SALT_BUCKETS_PER_PARTITION = 16

# Expected number of sampled rows for a key that is exactly at the hot key threshold.
_SAMPLE_ROWS_PER_KEY = 50
_SALT_COLUMN = "_salt"

# Bloom filter size, in 64-bit words.
_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of ``columns``, stored as a map from key hash to estimated row count.

    ``total`` is the estimated row count across all keys, hot or not.
    """

    columns: tuple[str, ...] = ()
    rows: Mapping[int, int] = field(default_factory=dict)
    total: int = 0

    def __bool__(self) -> bool:
        return bool(self.rows)

    def __or__(self, other: HotKeys) -> HotKeys:
        hashes = self.rows.keys() | other.rows.keys()
        row_counts = {h: self.rows.get(h, 0) + other.rows.get(h, 0) for h in hashes}
        return HotKeys(self.columns, row_counts, self.total + other.total)

    def alone(self) -> HotKeys:
        """Return a copy whose ``total`` counts only hot key rows, for a table filtered to those keys."""
        return replace(self, total=sum(self.rows.values()))

    @property
    def is_full(self) -> bool:
        """Whether ``MAX_HOT_KEYS`` was reached, in which case some hot keys may be missing."""
        return len(self.rows) >= MAX_HOT_KEYS

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key. It is never null."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in sorted(self.rows))
        return (
            F.expr(f"xxhash64({', '.join(self.columns)}) IN ({hashes})")
            if self
            else F.lit(False)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows with ordinary keys and the rows with hot keys."""
        return df.where(~self.matches()), df.where(self.matches())


class _EveryKey(HotKeys):
    def __bool__(self) -> bool:
        return True

    def matches(self) -> Column:
        return F.lit(True)


NO_HOT_KEYS = HotKeys()

# Treats every key as hot. Used when there are too many to list and an operator's regular path cannot handle any.
EVERY_KEY = _EveryKey()


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], max_rows: int | None = None
) -> HotKeys:
    """Estimate which keys have more than ``max_rows`` rows from a small sample of the key columns."""
    max_rows = max_rows or max_group_rows(df.sparkSession)
    fraction = min(
        1.0, _SAMPLE_ROWS_PER_KEY / min(max_rows, rows_per_task(df.sparkSession))
    )
    sampled = df.sample(fraction, seed=0).select(
        F.xxhash64(*map(F.expr, columns)).alias("key_hash")
    )
    counts = sampled.rollup("key_hash").count()
    return _select_hot_keys(
        counts.selectExpr("key_hash", f"bigint(round(count / {fraction}D)) AS rows"),
        columns,
        max_rows,
    )


def hot_keys_from_counts(
    counts: DataFrame, columns: Sequence[str], row_count: Column
) -> HotKeys:
    """Find the hot keys in ``counts``, which has one row per key, using ``row_count`` as each key's size."""
    key_counts = counts.select(
        F.xxhash64(*columns).alias("key_hash"), row_count.alias("rows")
    )
    total = key_counts.selectExpr("bigint(NULL)", "coalesce(sum(rows), 0)")
    return _select_hot_keys(
        key_counts.union(total), columns, max_group_rows(counts.sparkSession)
    )


def _select_hot_keys(
    key_counts: DataFrame, columns: Sequence[str], max_rows: int
) -> HotKeys:
    """Collect the hot keys from ``key_counts``, which has ``rows`` per ``key_hash`` and the total under a null hash."""
    top_keys = key_counts.where(f"key_hash IS NULL OR rows > {max_rows}").orderBy(
        F.isnotnull("key_hash"), F.desc("rows")
    )
    row_counts = dict(top_keys.take(MAX_HOT_KEYS + 1))
    total = row_counts.pop(None, 0)
    hot_keys = HotKeys(tuple(columns), row_counts, total)
    if hot_keys.is_full:
        log.warning(
            "At least %d values of %s have over %d rows each.",
            MAX_HOT_KEYS,
            ", ".join(columns),
            max_rows,
        )
    return hot_keys


def get_split_count(df: DataFrame, row_count: int) -> int:
    """Return enough splits for ``row_count`` rows to stay below the hot key threshold or fill all partitions evenly.

    Even if the session has few shuffle partitions, there are enough splits for each to fit in one task.
    """
    spark = df.sparkSession
    skew_splits = math.ceil(2 * row_count / max_group_rows(spark))
    balance_splits = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(spark)
    min_splits = math.ceil(row_count / rows_per_task(spark))
    return min(max(2, min(skew_splits, balance_splits), min_splits), MAX_SALT_BUCKETS)


def repartition_for_join(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition ``df`` by ``keys`` so a join with a co-partitioned table runs in exactly ``num_partitions`` tasks."""
    # A join overrides the partition count of a shuffle directly below it. Renaming the keys puts a projection between them.
    aliases = {key: f"_hashed_{key}" for key in keys}
    repartitioned = df.withColumnsRenamed(aliases).repartition(
        num_partitions, *aliases.values()
    )
    return repartitioned.withColumnsRenamed(
        {alias: key for key, alias in aliases.items()}
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[Column | str] = (LINE_NO,),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with few rows per key; ``how`` is inner, left, left_semi or left_anti.

    Rows with a hot key are salted by the hash of ``spread_by``, and only the lookup rows for hot keys are replicated
    for each salt. The salt is deterministic, so a retried task sends each row to the same partition. The lookup table
    grows with the data, so the decision to broadcast it is left to Spark's size threshold.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(table, list(keys), how)
    num_salts = F.when(
        hot.matches(), get_split_count(df, max(hot.rows.values()))
    ).otherwise(1)
    salted_rows = df.withColumn(_SALT_COLUMN, F.pmod(F.hash(*spread_by), num_salts))
    salted_table = table.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(salted_table, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def bloom_filter_rows(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose ``keys`` occur in ``table``, plus some false positives, without shuffling ``df``.

    Each key in the table sets one bit in a fixed-size Bloom filter, so the broadcast is bounded regardless of table size.
    A saturated filter only passes more false positives to the downstream join. Key types must match on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {_FILTER_WORDS})")
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & F.expr(f"_bits & {bit_mask} != 0"),
        "left_semi",
    )
