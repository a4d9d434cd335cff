"""Tests for exact-match benchmark decontamination. The benchmark items defined here are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartloom.llm import decontamination, jobs
from chartloom.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from chartloom.session import session_settings
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, executed_plan, make_df, random_text
from tests.support.compare import assert_same_rows, read_parquet_records

BENCHMARK_ITEMS = [
    (10, " ".join(random_text(11, 300).split()[20:45]).upper()),
    (9, ", ".join(random_text(11, 300).split()[40:50])),
    (9, " ".join(random_text(9, 40_000).split()[-12:])),
    (2, "Two... words!"),
    (3, "one"),
    (4, "école İstanbul"),
    (5, "ǅ ΣΟΦΟΣ"),
    (6, " ".join(random_text(12, 300).split()[:9]) + " differs"),
    (7, "?!"),
    (8, None),
    (None, random_text(15, 12)),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(spark, BENCHMARK_ITEMS, item_id=pa.int64(), text=pa.string())


def assert_matches_reference(result, docs):
    hit_positions = F.expr(
        "flatten(transform(spans, span -> sequence(span.start, span.stop - 1)))"
    )
    expected = [
        (doc_id, n_words, len(hits), hits, item_ids)
        for doc_id, n_words, hits, item_ids in plain.contamination(
            docs, BENCHMARK_ITEMS
        )
    ]
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", hit_positions, "item_ids"), expected
    )


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 1500])
def test_edge_cases_match_reference_with_single_or_multiple_broadcasts(
    odd_docs, benchmark, broadcast_bytes
):
    assert_matches_reference(
        find_contamination(odd_docs, benchmark, broadcast_bytes=broadcast_bytes),
        EDGE_CASE_DOCUMENTS,
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark, benchmark):
    code_points = [*range(0x100), 0x2003, 0x212A, 0x1F600]
    docs = [
        (code_point, "{0}Two{0}{0}words{0}".format(chr(code_point)))
        for code_point in code_points
    ]
    assert_matches_reference(find_contamination(make_df(spark, docs), benchmark), docs)


def test_distinguishes_items_of_different_lengths_with_shared_prefix(spark):
    words = [f"w{n}" for n in range(12)]
    items = [(length, " ".join(words[:length])) for length in range(4, 13)]
    docs = [
        (2 * n + pad, " ".join(["x"] * pad + words[:n]))
        for n in range(13)
        for pad in (0, 1)
    ]
    result = find_contamination(
        make_df(spark, docs),
        make_df(spark, items, item_id=pa.int64(), text=pa.string()),
    )
    expected = [
        (doc_id, n_words, len(hits), item_ids)
        for doc_id, n_words, hits, item_ids in plain.contamination(docs, items)
    ]
    assert_same_rows(result.drop("spans"), expected)


def test_hash_collisions_do_not_cause_false_positives(spark, benchmark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_window_hash", lambda lengths: F.col("length").cast("long")
    )
    docs = [row for row in EDGE_CASE_DOCUMENTS if row[0] != 9]
    assert_matches_reference(find_contamination(make_df(spark, docs), benchmark), docs)


def test_only_contaminated_rows_are_dropped(odd_docs, benchmark, as_if_huge):
    result = drop_contaminated(odd_docs, benchmark)
    expected = [
        row
        for row, reference in zip(
            EDGE_CASE_DOCUMENTS,
            plain.contamination(EDGE_CASE_DOCUMENTS, BENCHMARK_ITEMS),
        )
        if not reference[2]
    ]
    assert result.dtypes == odd_docs.dtypes
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_removes_spans_and_preserves_remaining_text(spark, odd_docs, benchmark):
    docs = make_df(
        spark, [(20, "- Keep THIS, two\nwords; and É. ONE"), (21, "... one")]
    )
    result = remove_contaminated_spans(
        odd_docs.unionByName(docs, allowMissingColumns=True), benchmark
    )
    assert result.dtypes == odd_docs.dtypes
    texts = dict(result.select("doc_id", "text").collect())
    words = random_text(11, 300).split()
    assert [texts[doc_id] for doc_id in (1, 2, 4, 10, 20, 21)] == [
        None,
        "",
        "",
        "a" * 70_000,
        "- Keep THIS, and É. ",
        "... ",
    ]
    assert texts[11] == " ".join(words[:20] + words[50:])


def test_handles_empty_corpus_and_empty_benchmark(odd_docs, no_docs, benchmark):
    assert find_contamination(no_docs, benchmark).collect() == []
    assert [
        row.n_hit for row in find_contamination(odd_docs, benchmark.limit(0)).collect()
    ] == [0] * len(EDGE_CASE_DOCUMENTS)


def test_skewed_duplicate_rows_are_distributed_across_partitions(
    spark, benchmark, as_if_huge
):
    docs = spark.range(0, 900, 1, 16).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'one more' AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = (
            find_contamination(docs, benchmark)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == [
        (2, 1, [3])
    ] * 900
    duplicates_per_partition = Counter(row.task for row in rows if row.doc_id is None)
    assert (
        duplicates_per_partition.total() == 300
        and max(duplicates_per_partition.values()) < 150
    )


def test_ngram_lookup_uses_single_codegen_stage_without_python_udfs(
    odd_docs, benchmark, monkeypatch
):
    materialize_spy = Mock(wraps=decontamination.materialize)
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    assert not re.search(
        "Python|Arrow|SortMergeJoin",
        executed_plan(find_contamination(odd_docs, benchmark)),
    )
    plan = executed_plan(*materialize_spy.call_args.args)
    stage, prefix_stage = re.findall(r"\*\((\d+)\) BroadcastHashJoin", plan)
    assert stage == prefix_stage
    assert plan.count(f"*({stage}) Generate") == 2 and not re.search(
        "Python|Arrow|SortMergeJoin", plan
    )


def test_job_matches_reference_on_sample(spark, sample, sample_texts):
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_records(sample, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, ids in plain.contamination(
            sample_texts.items(), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.benchmark_contamination(spark, sample), expected)
