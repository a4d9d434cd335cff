"""Tests for the quality classifier, evaluated by accuracy on held-out labels."""

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartloom.llm import jobs, quality, subword_model
from chartloom.llm.quality import drop_low_quality, quality_score, train_quality_model
from chartloom.llm.subword_model import SubwordSettings, fit_subword_model
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df, random_text
from tests.support.compare import assert_same_rows, read_parquet_records, collect_rows


def make_uppercase_spam(seed):
    """Generate synthetic spam with uppercase words separated by exclamation marks."""
    return "!! ".join(random_text(seed, 60).upper().split())


def make_keyword_spam(seed):
    """Generate synthetic spam with each word repeated ten times."""
    return " ".join(word for word in random_text(seed, 6).split() for _ in range(10))


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_softmax_classifies_unseen_text_into_three_classes():
    def make_texts(seeds):
        return pa.array(
            [
                text
                for seed in seeds
                for text in (
                    random_text(seed, 60),
                    make_uppercase_spam(seed),
                    make_keyword_spam(seed),
                )
            ]
        )

    model = fit_subword_model(
        make_texts(range(30)), np.tile([0, 1, 2], 30), 3, SubwordSettings()
    )
    probabilities = model.probabilities(make_texts(range(100, 150)))
    assert probabilities.argmax(axis=1).tolist() == [0, 1, 2] * 50
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert model.probabilities(make_texts([149])) == pytest.approx(probabilities[-3:])


@pytest.mark.parametrize("signs", [4, 7, 64])
def test_character_batch_size_does_not_affect_model_or_scores(monkeypatch, signs):
    texts = pa.array(
        [
            random_text(1, 40),
            make_uppercase_spam(2),
            "",
            "a",
            "żółć😀" * 50 + " end end",
            make_keyword_spam(3),
        ]
    )
    labels = np.array([1, 0, 0, 1, 0, 0])
    model = fit_subword_model(texts, labels, 2, SubwordSettings())
    expected = model.probabilities(texts)
    monkeypatch.setattr(subword_model, "_SIGNS_AT_ONCE", signs)
    assert np.array_equal(
        fit_subword_model(texts, labels, 2, SubwordSettings()).embeddings,
        model.embeddings,
    )
    assert model.probabilities(texts) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("section_bytes", [1, 50])
def test_chunked_scoring_matches_full_text_scoring(monkeypatch, section_bytes):
    texts = pa.array(
        [
            random_text(1, 40),
            make_keyword_spam(2),
            "",
            " " * 200,
            " " * 99 + "é é\n\n" + "\t" * 99 + "é x" + " " * 99,
        ]
    )
    model = fit_subword_model(
        texts, np.array([1, 0, 0, 0, 1]), 2, SubwordSettings(hash_bits=10)
    )
    expected = model.probabilities(texts)
    monkeypatch.setattr(subword_model, "_SECTION_BYTES", section_bytes)
    actual = np.vstack(
        [model.probabilities(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert actual == pytest.approx(expected, rel=1e-12)


def test_scoring_large_text_without_whitespace_has_bounded_peak_memory():
    model = fit_subword_model(
        pa.array([random_text(1, 40), make_uppercase_spam(2)]),
        np.array([1, 0]),
        2,
        SubwordSettings(),
    )
    large_text = pa.array(["abcdefgh" * (1 << 20)])
    tracemalloc.start()
    try:
        assert model.probabilities(large_text).sum() == pytest.approx(1)
        assert tracemalloc.get_traced_memory()[1] < 3 * large_text.nbytes
    finally:
        tracemalloc.stop()


def test_trains_scores_and_filters_with_edge_case_documents_and_labels(spark, odd_docs):
    spam_df = make_df(
        spark, [(doc_id, make_uppercase_spam(doc_id)) for doc_id in range(100, 110)]
    )
    docs_df = odd_docs.unionByName(spam_df, allowMissingColumns=True)
    positives = [(doc_id, 1) for doc_id in (9, 11, 11, 12, 14, 2**63 - 1, -(2**63))]
    labels = [
        *positives,
        *((doc_id, 0) for doc_id in range(100, 106)),
        (1, 0),
        (4, None),
        (5, 7),
        (None, 1),
        (999, 0),
    ]
    model = train_quality_model(docs_df, make_labels_df(spark, labels))
    scored = collect_rows(
        docs_df.select("doc_id", "text", quality_score("text", model))
    )
    scores = {doc_id: score for doc_id, _, score in scored}
    assert len(scored) == len(EDGE_CASE_DOCUMENTS) + 10 and all(
        0 <= row[2] <= 1 for row in scored
    )
    assert scores[1] == scores[2] == scores[3] and scores[109] < 0.3 < scores[14]
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row[:2] for row in scored if row[2] >= 0.3],
    )


def test_scores_default_to_one_half_without_training_data(spark, odd_docs, no_docs):
    model = train_quality_model(no_docs, make_labels_df(spark, [(1, 1)]))
    assert set(collect_rows(odd_docs.select(quality_score("text", model)))) == {(0.5,)}
    assert drop_low_quality(no_docs, model).collect() == []


def test_training_sample_respects_row_and_byte_limits_without_truncating_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quality, "fit_subword_model", lambda texts, *args: texts.to_pylist()
    )
    rows = [(doc_id, random_text(doc_id, 20)) for doc_id in range(100)]
    docs_df = make_df(spark, rows)
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(100)])
    row_limited = train_quality_model(docs_df, labels_df, sample_rows=30)
    byte_limited = train_quality_model(
        docs_df.repartition(5), labels_df, sample_bytes=1000
    )
    assert len(row_limited) == 30 and set(row_limited) < {text for _, text in rows}
    assert (
        800 < sum(map(len, byte_limited)) <= 1000
        and byte_limited == row_limited[: len(byte_limited)]
    )


def test_predicts_held_out_labels_accurately_without_leakage(spark, sample, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_records(sample, "labels")
    }
    scored = collect_rows(jobs.score_document_quality(spark, sample))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in scored
    )
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in scored)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, held_out, _, predicted in scored
                    if held_out and true_labels.get(doc_id) == label
                ]
            )
            > 0.9
        )

    flipped_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df, docs_df = (
        jobs.read_corpus_table(spark, sample, name) for name in ("labels", "documents")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(jobs.score_document_quality(spark, str(tmp_path)), scored)
