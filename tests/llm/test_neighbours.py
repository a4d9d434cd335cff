"""Tests for nearest-neighbour search, validated against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from chartloom.llm import jobs
from chartloom.llm.dimension_scan import AdaptiveScan, Vectors, normalize_rows
from chartloom.llm.neighbours import build_index, load_index, save_index, search
from tests.llm import plain
from tests.llm.corpus import make_df
from tests.support.compare import assert_same_rows, read_parquet_records, collect_rows


def make_embeddings_df(spark, rows):
    df = make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return df.selectExpr(
        "*",
        *(f"0 AS {name}" for name in ("vector", "list_id", "block_0", "rank", "score")),
    )


def make_clustered_vectors(num_rows, dimensions, num_clusters):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(num_clusters, dimensions))
    return centroids[rng.integers(num_clusters, size=num_rows)] + rng.normal(
        0, 0.3, (num_rows, dimensions)
    )


def validate_and_compute_recall(results, vectors, query_ids):
    """Validate the ranks and scores in ``results`` and return recall@5."""
    hits = 0
    for query_id in query_ids:
        exact = plain.nearest(vectors, query_id, len(vectors))
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [dict(exact)[vec_id] for vec_id in ids], abs=1e-14
        )
        hits += len(set(ids) & set(dict(exact[:5])))
    assert len(results) == 5 * len(query_ids)
    return hits / len(results)


def make_blocked_vectors(points):
    rotated = (
        points @ np.linalg.qr(np.random.default_rng(1).normal(size=(128, 128))).Q
    ).astype(np.float32)
    return Vectors(np.arange(len(points)), points, np.hsplit(rotated, 8))


def test_initial_bound_prunes_distant_list_after_first_block_and_keeps_ties():
    points = normalize_rows(make_clustered_vectors(2000, 128, 20))
    vectors = make_blocked_vectors(points)
    scores = points @ points[0]
    fifth_id = np.argsort(-scores)[5]
    distant_ids = np.flatnonzero(scores < 0.5)
    unbounded, bounded = (
        AdaptiveScan(vectors, 5, 2.1, True, bound)
        for bound in (-math.inf, scores[fifth_id])
    )
    for scan in (unbounded, bounded):
        scan.scan(np.arange(1), vectors, np.append(distant_ids, fifth_id))
    assert bounded.matches().ids.tolist() == [fifth_id]
    assert (
        bounded.blocks_compared == len(distant_ids) + 8 < unbounded.blocks_compared / 4
    )


def test_scan_prunes_most_candidates_early_and_keeps_nearest_neighbours():
    points = normalize_rows(make_clustered_vectors(2000, 128, 20))
    vectors = make_blocked_vectors(points)
    scan = AdaptiveScan(vectors, 5, 2.1, skip_own_id=True)
    scan.scan(np.arange(50), vectors, np.arange(2000))
    assert scan.blocks_compared < 0.25 * 50 * 2000 * 8
    assert (
        np.mean(
            scan.matches().ids.reshape(50, 5)
            == np.argsort(-points[:50] @ points.T)[:, 1:6]
        )
        > 0.98
    )


def test_clustered_vectors_with_duplicates_meet_recall_target_with_few_probes(
    spark, output
):
    points = make_clustered_vectors(3000, 24, 30)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    save_index(build_index(embeddings_df), output)
    index = load_index(spark, output)
    assert (
        index.rows.count() == 3000 and index.probes < len(index.quantizer.centroids) / 4
    )
    results = collect_rows(
        search(
            index, embeddings_df.where("vec_id % 50 = 0"), 5, task_components=24 * 16
        )
    )
    assert validate_and_compute_recall(results, vectors, range(0, 3000, 50)) >= 0.9
    assert [row[2] for row in sorted(results) if row[0] == 150] == [0, 3, 6, 9, 12]


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (4, [0.0, 1e-200]),
        (3, [0.0, -2.0]),
        (2, [3e200, 4e200]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, math.inf],
        [1.0, 1.0, 1.0],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid, *enumerate(invalid, 10), (None, [1.0, 0.0])]
    )
    result_df = search(
        build_index(embeddings_df),
        embeddings_df.where("vec_id >= 5 OR vec_id IS NULL"),
        5,
    )
    assert_same_rows(result_df, [(5, 1, 2, 0.6), (5, 2, 3, 0.0), (5, 3, 4, 0.0)])


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0, 2.0])])
    assert search(build_index(empty_df), single_row_df, 5).collect() == []
    index = build_index(single_row_df)
    assert (
        search(index, single_row_df, 5).collect()
        == search(index, empty_df, 5).collect()
        == []
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_job_meets_recall_target_on_sample_data(spark, sample_data, scale):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_records(sample_data / scale, "embeddings")
    }
    results = collect_rows(jobs.nearest_embeddings(spark, str(sample_data / scale)))
    assert (
        validate_and_compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
        )
        >= 0.9
    )
