"""Tests that shards have exact sizes, preserve all rows and are uniformly shuffled."""

import json
import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartloom.errors import StorageError
from chartloom.llm import jobs, sharding
from chartloom.llm.sharding import (
    sample_allocation_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
)
from tests.support.compare import assert_same_rows, collect_rows


def assert_round_robin_positions(sharded_df, num_shards):
    positions = collect_rows(sharded_df.select("shard", "slot"))
    assert sorted(positions) == sorted(
        (i % num_shards, i // num_shards) for i in range(len(positions))
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = Counter(sample_hypergeometric(7, 5, 8, rng) for _ in range(8000))
    assert set(counts) == {3, 4, 5, 6, 7}
    for k, count in counts.items():
        assert count / 8000 == pytest.approx(
            math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8), abs=0.02
        )


def test_samples_from_large_population_have_expected_mean_and_variance():
    rng = np.random.default_rng(0)
    samples = [
        sample_hypergeometric(10**10, 3 * 10**10, 40_000, rng) for _ in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(10_000, abs=8) and np.var(
        samples
    ) == pytest.approx(7_500, rel=0.12)


def test_allocation_matrix_has_exact_row_and_column_sums():
    matrix = sample_allocation_matrix([5, 0, 1000, 33], 8, np.random.default_rng(1))
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == [5, 0, 1000, 33]
    assert matrix.sum(axis=0).tolist() == [130] * 6 + [129] * 2


@pytest.mark.parametrize("block_rows", [1, 5, 100])
def test_allocation_matrix_follows_expected_distribution_for_any_block_size(
    monkeypatch, block_rows
):
    monkeypatch.setattr(sharding, "_NUMPY_ROWS", block_rows)
    partition_sizes = [2, 3, 1, 4]
    rng = np.random.default_rng(0)
    counts = Counter(
        tuple(sample_allocation_matrix(partition_sizes, 2, rng)[:, 0].tolist())
        for _ in range(4000)
    )
    for first_shard_counts, count in counts.items():
        combinations = math.prod(map(math.comb, partition_sizes, first_shard_counts))
        assert sum(first_shard_counts) == 5 and count / 4000 == pytest.approx(
            combinations / math.comb(10, 5), abs=0.02
        )


def test_allocation_matrix_has_exact_sums_for_tens_of_billions_of_rows():
    partition_sizes = [3 * 10**9, *[400_000] * 50_000, 0, 10**9]
    matrix = sample_allocation_matrix(partition_sizes, 8, np.random.default_rng(1))
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == partition_sizes
    assert matrix.sum(axis=0).tolist() == [3 * 10**9] * 8


def test_shuffle_follows_allocation_matrix_and_randomizes_row_order(spark, tmp_path):
    spark.range(0, 6001, 1, 7).withColumn(
        "source", F.spark_partition_id()
    ).write.parquet(f"{tmp_path}/in")
    input_df = spark.read.parquet(f"{tmp_path}/in")
    sharded_df = shuffle_into_shards(input_df, f"{tmp_path}/a", 3, is_file_scan=True)
    assert_round_robin_positions(sharded_df, 3)
    ids, sources, slots, shards = map(np.array, zip(*sorted(collect_rows(sharded_df))))
    assert ids.tolist() == list(range(6001))

    end_offsets = [
        json.loads(line)["ends"]
        for line in (tmp_path / "a/matrix.json").read_text().splitlines()
    ]
    assert sorted(end_offsets) == sorted(
        np.bincount(shards[sources == i]).cumsum().tolist() for i in range(7)
    )
    for left, right in [
        (ids, slots),
        (ids % 857, shards),
        (slots[1:], slots[:-1]),
        (shards[1:], shards[:-1]),
    ]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.05
    files = sorted(Path(tmp_path, "a/rows/shard=1").glob("*.parquet"))
    assert len(files) == 3 and [
        slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()
    ] == list(range(2000))

    assert_same_rows(
        shuffle_into_shards(input_df, f"{tmp_path}/b", 3, is_file_scan=True), sharded_df
    )
    other_seed_df = shuffle_into_shards(
        input_df, f"{tmp_path}/c", 3, seed=1, is_file_scan=True
    )
    assert len(set(collect_rows(other_seed_df)) & set(collect_rows(sharded_df))) < 10


def test_overwrites_shard_and_slot_and_preserves_other_columns_of_edge_case_documents(
    odd_docs, output
):
    sharded_df = shuffle_into_shards(
        odd_docs.withColumns({"shard": F.lit("old"), "slot": F.lit("old")}), output, 32
    )
    assert_round_robin_positions(sharded_df, 32)
    assert_same_rows(sharded_df.drop("shard", "slot"), odd_docs)


def test_empty_input_produces_no_shards_and_non_empty_output_dir_is_rejected(
    no_docs, output
):
    assert shuffle_into_shards(no_docs, output, 8).collect() == []
    with pytest.raises(StorageError, match="not empty"):
        shuffle_into_shards(no_docs, output, 8)


def test_job_writes_all_sample_documents(spark, sample, sample_texts):
    result_df = jobs.shard_documents(spark, sample)
    assert_round_robin_positions(result_df, 8)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sample_texts.items()
    ]
    assert_same_rows(result_df.drop("shard", "slot"), expected)
