"""Prepare a corpus: filter by quality, remove near duplicates and benchmark contamination, then tokenize.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve the
input schema, including any extra columns. Empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from chartloom.llm.decontamination import drop_contaminated
from chartloom.llm.jobs import (
    encode_and_decode,
    fit_quality_model,
    read_corpus_table,
    read_documents,
)
from chartloom.llm.quality import drop_low_quality
from chartloom.llm.simhash import drop_near_duplicates
from chartloom.llm.task_files import require_empty
from chartloom.session import build_session
from chartloom.sources.storage import new_temp_folder, temporary_stages


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text scores as empty; without labels, all are kept."""
    return drop_low_quality(docs, fit_quality_model(spark, docs, data_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Exact duplicates form a cluster, as do all blank texts."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and decoded text. Null and empty texts have no ids."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding_and_decoding", tokenize),
]


def run_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the stages to ``documents``. Each writes a Parquet table under its name in a new ``output_dir``."""
    output_root = output_dir or new_temp_folder(spark, "corpus")
    require_empty(spark, output_root)
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        with temporary_stages():
            stage(spark, docs, data_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for each stage's table")
    run_pipeline(build_session(), **vars(parser.parse_args()))
