"""Test that each pipeline stage processes the full output of the previous stage."""

import pyarrow as pa

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import make_df
from tests.support.compare import assert_same_rows, read_parquet_records, collect_rows


def read_stage_tables(spark, output_dir):
    return [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def write_corpus(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, [(None, None)], doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    items = make_df(
        spark, [(1, "two words"), (None, None)], item_id=pa.int64(), text=pa.string()
    )
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output_on_sample(
    spark, sample, sample_texts, library_tokenizer, output
):
    result = corpus_pipeline.run_pipeline(spark, sample, output)
    *filtered, _ = read_stage_tables(spark, output)
    assert all(
        table.dtypes == spark.read.parquet(f"{sample}/documents.parquet").dtypes
        for table in filtered
    )
    high_quality, deduped, decontaminated = (
        dict(collect_rows(table.select("doc_id", "text"))) for table in filtered
    )
    assert (
        sample_texts.items()
        > high_quality.items()
        > deduped.items()
        > decontaminated.items()
    )

    labels = read_parquet_records(sample, "labels")
    assert sum(
        (row["doc_id"] in high_quality) != row["quality"] for row in labels
    ) <= 0.01 * len(labels)
    fingerprints = {
        doc_id: plain.simhash(text) for doc_id, text in high_quality.items()
    }
    clusters = plain.connected_components(set(fingerprints.values()), 4)
    assert set(deduped) == {
        min(doc_id for doc_id, value in fingerprints.items() if value in cluster)
        for cluster in clusters
    }
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_records(sample, "benchmark")
    ]
    assert set(decontaminated) == {
        doc_id
        for doc_id, _, hits, _ in plain.contamination(deduped.items(), items)
        if not hits
    }
    encoded = [
        (doc_id, library_tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in decontaminated.items()
    ]
    assert_same_rows(result.select("doc_id", "ids"), encoded)


def test_preserves_input_schema_for_edge_case_documents(
    spark, odd_docs, tmp_path, output
):
    result = corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, odd_docs, tmp_path / "in"), output
    )
    assert all(
        table.dtypes == odd_docs.dtypes
        for table in read_stage_tables(spark, output)[:-1]
    )
    assert_same_rows(
        result.select("doc_id"),
        zip([1, 4, 7, 8, 9, 10, 11, 12, 12, None, -(2**63), 2**63 - 1]),
    )


def test_empty_corpus_returns_no_rows(spark, no_docs, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_corpus(spark, no_docs, tmp_path)
        ).collect()
        == []
    )
