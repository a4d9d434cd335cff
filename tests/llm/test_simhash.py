"""Tests for SimHash fingerprints and near-duplicate groups, validated against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chartloom.llm import jobs, popcount_grid, simhash
from chartloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from chartloom.session import GROUP_ROWS_SETTING, session_settings
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df, random_text
from tests.support.compare import assert_same_rows, collect_rows


def signed(value):
    return value - (value >> 63 << 64)


def expected_groups(documents):
    """Yield each document's ID, its unsigned fingerprint and the smallest ID in its connected component."""
    fingerprints = [(doc_id, plain.simhash(text)) for doc_id, text in documents]
    group_by_fp = {
        value: group
        for group in plain.connected_components({fp for _, fp in fingerprints}, 4)
        for value in group
    }
    for doc_id, value in fingerprints:
        yield doc_id, value, min(
            (
                other_id
                for other_id, fp in fingerprints
                if fp in group_by_fp[value] and other_id is not None
            ),
            default=None,
        )


def make_edge_case_fingerprints():
    """Generate random values, chains at and just above the Hamming threshold, a dense cluster and equal popcounts."""
    rng = random.Random(3)

    def flip_bits(value, num_bits, width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(width), num_bits))

    values = [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(200)),
        *(rng.getrandbits(24) for _ in range(900)),
    ]
    for _ in range(300):
        values.append(flip_bits(values[-1], rng.choice([4, 4, 4, 4, 5])))
    values += [flip_bits(values[5], rng.randint(1, 6), width=18) for _ in range(400)]
    values += [
        sum(rng.choice([1, 2]) << 2 * i for i in range(12)) << 40 for _ in range(200)
    ]
    return sorted(set(values))


def compute_groups(spark, values, max_distance):
    fingerprints_df = make_df(spark, zip(map(signed, values)), fingerprint=pa.int64())
    root_by_fp = dict(
        collect_rows(
            popcount_grid.fingerprint_components(fingerprints_df, max_distance)
        )
    )
    groups = {}
    for value in values:
        groups.setdefault(root_by_fp.get(signed(value), signed(value)), set()).add(
            value
        )
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize(
    ("distance", "task_rows"), [(4, 200_000), (4, 300), (0, 200_000), (7, 200_000)]
)
def test_grid_join_matches_all_pairs_comparison(spark, distance, task_rows):
    values = make_edge_case_fingerprints()
    small_task_conf = {
        GROUP_ROWS_SETTING: str(task_rows),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with session_settings(spark, small_task_conf):
        assert compute_groups(spark, values, distance) == plain.connected_components(
            values, distance
        )


def test_subdividing_grid_within_task_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(popcount_grid, "_SMALL_CELL", 2)
    values = make_edge_case_fingerprints()
    assert compute_groups(spark, values, 2) == plain.connected_components(values, 2)


def test_embedding_hamming_distance_equals_popcount_manhattan_distance(spark):
    values = random.Random(1).sample(make_edge_case_fingerprints(), 200)
    df = make_df(spark, zip(map(signed, values)), fingerprint=pa.int64())
    points = [
        point % 2**64
        for (point,) in collect_rows(df.select(popcount_grid.embed(df.fingerprint)))
    ]
    popcounts = np.array(
        [[(value >> 2 * i & 3).bit_count() for i in range(32)] for value in values]
    )
    for i in range(1, 200):
        manhattan = np.abs(popcounts[i] - popcounts[i - 1]).sum()
        assert (
            (points[i] ^ points[i - 1]).bit_count()
            == manhattan
            <= (values[i] ^ values[i - 1]).bit_count()
        )


def test_groups_edge_case_documents(odd_docs):
    expected = [
        (doc_id, signed(value), min_id)
        for doc_id, value, min_id in expected_groups(EDGE_CASE_DOCUMENTS)
    ]
    assert_same_rows(near_duplicate_groups(odd_docs), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    odd_docs, as_if_huge
):
    duplicates_df = odd_docs.where("doc_id = 4").selectExpr(
        "explode(sequence(100L, 160L)) AS doc_id", "* EXCEPT (doc_id)"
    )
    deduplicated_df = drop_near_duplicates(odd_docs.unionByName(duplicates_df))
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected = [1, 4, 5, 7, 8, 9, 10, 11, 12, 12, None, -(2**63), 2**63 - 1]
    assert_same_rows(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(doc_id, "own") for doc_id in expected],
    )


def test_empty_input_produces_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []


def test_job_matches_all_pairs_comparison_on_sample_data(spark, sample, sample_texts):
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in expected_groups(sample_texts.items())
    ]
    assert_same_rows(jobs.near_duplicate_documents(spark, sample), expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


@pytest.mark.parametrize("section_bytes", [1, 9, 100])
def test_chunk_size_does_not_affect_fingerprints(monkeypatch, section_bytes):
    texts = [
        "",
        " \t ",
        "One",
        "a  B\x0bc" + " " * 300,
        "a b c d" + "\n" * 300,
        "x" * 500 + " É\x1fy",
        random_text(5, 400),
    ]
    monkeypatch.setattr(simhash, "_SECTION_BYTES", section_bytes)
    assert simhash._compute_fingerprints(4, pa.array(texts)).to_pylist() == [
        signed(plain.simhash(text)) for text in texts
    ]


def test_bit_counters_do_not_overflow_on_long_text_of_single_letter_words():
    assert simhash._compute_fingerprints(4, pa.array(["a " * 200_000])).to_pylist() == [
        signed(plain.simhash("a a a a"))
    ]
