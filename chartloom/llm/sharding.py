"""Shuffle rows uniformly into shards of exact sizes, using a hypergeometric allocation matrix.

Follows Gustedt, "Efficient sampling of random permutations" (2008): sample how many rows each partition sends to each
shard (the communication matrix), permute every partition, exchange the rows, and permute again within each shard. Rows
cross the network once and never leave the JVM; only one count per partition is collected.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.llm.batches import bounded_ranges, offsets_of
from chartloom.llm.task_files import require_empty
from chartloom.session import session_settings
from chartloom.sources.storage import materialize, write_small_file

# The matrix is broadcast. If partitions * shards would exceed this limit, the input is read in fewer, larger splits.
MAX_MATRIX_CELLS = 4_000_000

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33

# The largest population that numpy's hypergeometric samplers support.
_NUMPY_ROWS = 10**9 - 1


def shuffle_into_shards(
    df: DataFrame, folder: str, shards: int, seed: int = 0, is_file_scan: bool = False
) -> DataFrame:
    """Write ``df`` in a uniformly random order to ``folder/rows/shard=<n>/``, and return the written rows.

    Every row, including duplicates and rows with nulls, appears exactly once, with its ``shard`` and its ``slot`` in
    that shard, numbered consecutively from 0. Existing columns with those names are replaced. Shard sizes differ by at
    most one row, and reading a shard's files in name order yields its slots in order. Empty input writes no shards.
    ``folder/matrix.json`` records the allocation matrix.

    Partitioning must not change between the count and the shuffle, so ``df`` is materialized first unless
    ``is_file_scan`` says it is read directly from files. The same files, split size and seed give the same result.
    """
    if not 1 <= shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must lie between 1 and {MAX_MATRIX_CELLS}.")
    spark = df.sparkSession
    require_empty(spark, folder)
    source = df.drop("shard", "slot")
    source = source if is_file_scan else materialize(source)
    with session_settings(spark, _deterministic_split_conf(spark, shards)):
        counts_df = (
            source.select(F.spark_partition_id().alias("partition"))
            .groupBy("partition")
            .count()
        )
        sizes = dict(sorted(counts_df.collect()))
        matrix = sample_allocation_matrix(
            list(sizes.values()), shards, np.random.default_rng(seed)
        )
        routed_df = _assign_shards(
            source,
            _store_matrix(spark, list(sizes), matrix, f"{folder}/matrix.json"),
            seed,
        )
        shuffled_df = _exchange_and_permute(
            routed_df, shards, max(1, math.ceil(len(sizes) / shards)), seed
        )
        shuffled_df.write.partitionBy("shard").parquet(f"{folder}/rows")
    return spark.read.schema(shuffled_df.schema).parquet(f"{folder}/rows")


def sample_allocation_matrix(
    partition_sizes: Sequence[int], shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard under a uniform permutation of all rows.

    Counts are first sampled for blocks of adjacent partitions and then split among each block's partitions, which gives
    the same distribution. Only the few block-level draws can exceed numpy's population limit.
    """
    offsets = offsets_of(partition_sizes)
    base_size, remainder = divmod(int(offsets[-1]), shards)
    capacities = base_size + (np.arange(shards) < remainder)
    matrix = np.zeros((len(partition_sizes), shards), np.int64)
    for start, stop in bounded_ranges(offsets, _NUMPY_ROWS):
        block_counts = _sample_shard_counts(
            int(offsets[stop] - offsets[start]), capacities.tolist(), rng
        )
        capacities -= block_counts
        for partition in range(start, stop - 1):
            matrix[partition] = rng.multivariate_hypergeometric(
                block_counts, partition_sizes[partition]
            )
            block_counts -= matrix[partition]
        matrix[stop - 1] = block_counts
    return matrix


def _sample_shard_counts(
    num_rows: int, capacities: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the row count of each shard when ``num_rows`` rows are randomly assigned to free slots."""
    counts, remaining_capacity = [], sum(capacities)
    for capacity in capacities:
        remaining_capacity -= capacity
        counts.append(
            sample_hypergeometric(capacity, remaining_capacity, num_rows, rng)
        )
        num_rows -= counts[-1]
    return np.array(counts, np.int64)


def sample_hypergeometric(
    good: int, bad: int, draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items in ``draws`` draws without replacement. Unlike numpy, supports over 10**9 items.

    Uses inverse transform sampling over all outcomes whose probability is non-negligible in double precision.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mean = draws * good / (good + bad)
    half_width = 10 * math.sqrt(mean) + 40
    low = max(low, int(mean - half_width))
    high = min(high, int(mean + half_width))
    k = np.arange(low, high, dtype=np.float64)
    pmf_ratios = (good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1))
    log_weights = np.concatenate([[0], np.cumsum(np.log(pmf_ratios))])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _deterministic_split_conf(spark: SparkSession, shards: int) -> dict[str, str]:
    """Return Spark settings that keep file splits identical across jobs, regardless of the number of live executors."""
    min_partitions_key = "spark.sql.files.minPartitionNum"
    return {
        min_partitions_key: spark.conf.get(min_partitions_key, None)
        or str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.maxPartitionNum": str(MAX_MATRIX_CELLS // shards),
    }


def _store_matrix(
    spark: SparkSession, partitions: Sequence[int], matrix: np.ndarray, path: str
) -> DataFrame:
    """Write and return one row per ``partition``, with the end offset of each shard's row range in ``ends``."""
    end_offsets = zip(partitions, matrix.cumsum(axis=1).tolist())
    write_small_file(
        spark,
        path,
        "".join(
            json.dumps({"partition": p, "ends": row}) + "\n" for p, row in end_offsets
        ),
    )
    return spark.read.schema("partition int, ends array<bigint>").json(path)


def _assign_shards(source: DataFrame, matrix: DataFrame, seed: int) -> DataFrame:
    """Permute each partition locally, and assign its rows to shards according to the allocation matrix."""
    permuted_df = (
        source.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("origin")
        )
        .sortWithinPartitions(F.xxhash64(F.lit(f"send {seed}"), "origin"), "origin")
        .select(
            "row",
            F.spark_partition_id().alias("partition"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    row_index = F.col("place") % (1 << _ROW_BITS)
    shard = F.when(
        row_index < F.element_at("ends", -1),
        F.size(F.filter("ends", lambda end: end <= row_index)),
    )
    partition_error = F.raise_error(
        F.lit(
            "The input's partitions changed after they were counted; it is not a file scan."
        )
    )
    return permuted_df.join(F.broadcast(matrix), "partition", "left").select(
        "row", "place", shard.otherwise(partition_error).alias("shard")
    )


def _exchange_and_permute(
    routed_df: DataFrame, shards: int, files_per_shard: int, seed: int
) -> DataFrame:
    """Order each shard by a second random key, which also distributes its rows across one task per output file."""
    sort_key = F.xxhash64(F.lit(f"receive {seed}"), "place")
    file_id = (
        F.col("shard") * files_per_shard + F.pmod(sort_key, F.lit(files_per_shard))
    ).cast("int")
    assigned_df = routed_df.withColumns({"draw": sort_key, "file": file_id})
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("file"))
    # One row per file, so this is bounded by the matrix size. The count reads none of the input columns.
    offsets_df = (
        assigned_df.groupBy("shard", "file")
        .count()
        .select("file", (running_count - F.col("count")).alias("start"))
    )
    index_in_file = (
        F.row_number().over(
            Window.partitionBy("shard", "file").orderBy("draw", "place")
        )
        - 1
    )
    return (
        assigned_df.join(F.broadcast(offsets_df), "file", "left")
        .repartitionById(shards * files_per_shard, "file")
        .withColumn("slot", F.col("start") + index_in_file)
        .select("row.*", "slot", "shard")
    )
